SELECT country, date,
  CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(deaths) AS BIGINT) AS deaths,
  CAST(sum(recovered) AS BIGINT) AS recovered,
  CAST(count(*) FILTER (WHERE confirmed IS NULL OR deaths IS NULL OR recovered IS NULL) AS BIGINT) AS n_missing
FROM P GROUP BY country, date
