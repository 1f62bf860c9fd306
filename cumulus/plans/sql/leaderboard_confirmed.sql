, t AS (
  SELECT country, date, CAST(CASE WHEN count(confirmed) = count(*) THEN sum(confirmed) END AS BIGINT) AS confirmed,
    CAST(CASE WHEN count(deaths) = count(*) THEN sum(deaths) END AS BIGINT) AS deaths,
    CAST(CASE WHEN count(recovered) = count(*) THEN sum(recovered) END AS BIGINT) AS recovered
  FROM P WHERE date = (SELECT max(date) FROM P) GROUP BY country, date
)
SELECT CAST(rank AS INTEGER) AS rank, country, date, confirmed, deaths, recovered, pct_deaths FROM (
  SELECT row_number() OVER (ORDER BY confirmed DESC NULLS LAST, deaths DESC NULLS LAST, country) AS rank,
    country, date, confirmed, deaths, recovered, CAST(100 AS DOUBLE) * deaths / confirmed AS pct_deaths
  FROM t) WHERE rank <= 25
