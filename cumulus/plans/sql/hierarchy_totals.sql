SELECT 'location' AS level, country, subregion, date,
  CAST(CASE WHEN count(confirmed) = count(*) THEN sum(confirmed) END AS BIGINT) AS confirmed,
  CAST(CASE WHEN count(deaths) = count(*) THEN sum(deaths) END AS BIGINT) AS deaths,
  CAST(CASE WHEN count(recovered) = count(*) THEN sum(recovered) END AS BIGINT) AS recovered
FROM P GROUP BY country, subregion, date
UNION ALL
SELECT 'country', country, NULL, date,
  CAST(CASE WHEN count(confirmed) = count(*) THEN sum(confirmed) END AS BIGINT),
  CAST(CASE WHEN count(deaths) = count(*) THEN sum(deaths) END AS BIGINT),
  CAST(CASE WHEN count(recovered) = count(*) THEN sum(recovered) END AS BIGINT)
FROM P GROUP BY country, date
UNION ALL
SELECT 'world', NULL, NULL, date,
  CAST(CASE WHEN count(confirmed) = count(*) THEN sum(confirmed) END AS BIGINT),
  CAST(CASE WHEN count(deaths) = count(*) THEN sum(deaths) END AS BIGINT),
  CAST(CASE WHEN count(recovered) = count(*) THEN sum(recovered) END AS BIGINT)
FROM P GROUP BY date
