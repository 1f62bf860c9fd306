, t AS (
  SELECT country, CAST(CASE WHEN count(confirmed) = count(*) THEN sum(confirmed) END AS BIGINT) AS confirmed
  FROM P WHERE date = (SELECT max(date) FROM P) GROUP BY country
), med AS (SELECT country, quantile_cont(CAST(confirmed AS DOUBLE), 0.5) AS median_confirmed FROM t GROUP BY country)
SELECT country, median_confirmed,
  CAST(row_number() OVER (ORDER BY median_confirmed ASC NULLS LAST, country) AS INTEGER) AS position
FROM med
