SELECT min(long) AS minimum, max(long) AS maximum, avg(long) AS mean,
  quantile_cont(long, 0.5) AS median, stddev_samp(long) AS sd,
  quantile_cont(long, 0.75) - quantile_cont(long, 0.25) AS IQR,
  CAST(count(DISTINCT long) AS BIGINT) AS n_distinct
FROM P
