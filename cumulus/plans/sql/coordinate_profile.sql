SELECT key, min(value) AS minimum, max(value) AS maximum, avg(value) AS mean,
  quantile_cont(value, 0.5) AS median, stddev_samp(value) AS sd,
  quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS IQR,
  CAST(count(DISTINCT value) AS BIGINT) AS n_distinct
FROM (SELECT lat, long FROM P) UNPIVOT INCLUDE NULLS (value FOR key IN (lat, long))
GROUP BY key
