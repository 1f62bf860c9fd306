SELECT country,
  CAST(CASE WHEN count(confirmed) = count(*) THEN sum(confirmed) END AS BIGINT) AS confirmed,
  CAST(CASE WHEN count(deaths) = count(*) THEN sum(deaths) END AS BIGINT) AS deaths
FROM P WHERE date = (SELECT max(date) FROM P) GROUP BY country
