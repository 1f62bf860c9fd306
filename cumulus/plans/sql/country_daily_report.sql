, s AS (
  SELECT country, date, CAST(CASE WHEN count(confirmed) = count(*) THEN sum(confirmed) END AS BIGINT) AS confirmed,
    CAST(CASE WHEN count(deaths) = count(*) THEN sum(deaths) END AS BIGINT) AS deaths,
    CAST(CASE WHEN count(recovered) = count(*) THEN sum(recovered) END AS BIGINT) AS recovered, CAST(CASE WHEN count(new_confirmed) = count(*) THEN sum(new_confirmed) END AS BIGINT) AS new_confirmed,
    CAST(CASE WHEN count(new_deaths) = count(*) THEN sum(new_deaths) END AS BIGINT) AS new_deaths,
    CAST(CASE WHEN count(new_recovered) = count(*) THEN sum(new_recovered) END AS BIGINT) AS new_recovered FROM P WHERE country = 'Marendia' GROUP BY country, date
), g AS (
  SELECT country, date, confirmed, deaths, recovered, new_confirmed, new_deaths, new_recovered,
    100 * (CAST(confirmed AS DOUBLE) / lag(confirmed) OVER w - 1) AS confirmed_inc,
    100 * (CAST(deaths AS DOUBLE) / lag(deaths) OVER w - 1) AS deaths_inc,
    100 * (CAST(recovered AS DOUBLE) / lag(recovered) OVER w - 1) AS recovered_inc,
    CASE WHEN confirmed > 0 THEN CAST(100 AS DOUBLE) * deaths / confirmed WHEN confirmed <= 0 THEN 0.0 END AS death_pct,
    CASE WHEN confirmed > 0 THEN CAST(100 AS DOUBLE) * recovered / confirmed WHEN confirmed <= 0 THEN 0.0 END AS recovery_pct,
    row_number() OVER (ORDER BY date DESC NULLS LAST) AS from_end
  FROM s WINDOW w AS (ORDER BY date NULLS FIRST)
)
SELECT country, date, confirmed, deaths, recovered, new_confirmed, new_deaths, new_recovered,
  confirmed_inc, deaths_inc, recovered_inc, death_pct, recovery_pct
FROM g WHERE from_end <= 15
