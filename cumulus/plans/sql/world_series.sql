SELECT date,
  CAST(CASE WHEN count(confirmed) = count(*) THEN sum(confirmed) END AS BIGINT) AS confirmed,
  CAST(CASE WHEN count(deaths) = count(*) THEN sum(deaths) END AS BIGINT) AS deaths,
  CAST(CASE WHEN count(recovered) = count(*) THEN sum(recovered) END AS BIGINT) AS recovered,
  CAST(CASE WHEN count(new_confirmed) = count(*) THEN sum(new_confirmed) END AS BIGINT) AS new_confirmed,
  CAST(CASE WHEN count(new_deaths) = count(*) THEN sum(new_deaths) END AS BIGINT) AS new_deaths,
  CAST(CASE WHEN count(new_recovered) = count(*) THEN sum(new_recovered) END AS BIGINT) AS new_recovered
FROM P GROUP BY date
