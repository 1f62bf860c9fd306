SELECT min(lat) AS minimum, max(lat) AS maximum, avg(lat) AS mean,
  quantile_cont(lat, 0.5) AS median, stddev_samp(lat) AS sd,
  quantile_cont(lat, 0.75) - quantile_cont(lat, 0.25) AS IQR,
  CAST(count(DISTINCT lat) AS BIGINT) AS n_distinct
FROM P
