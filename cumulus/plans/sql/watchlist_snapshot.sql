, k AS (
  SELECT * FROM P WHERE country IN ('Veltoria', 'Marendia', 'Quellan', 'Sundmark', 'Ostrelia',
    'Kavarro', 'Tiberra', 'Norvask', 'Ærøvik', 'São Velmar', 'Kestrel, Republic of', 'Dunhallow', 'Ysmir')
), t AS (
  SELECT country, CAST(CASE WHEN count(confirmed) = count(*) THEN sum(confirmed) END AS BIGINT) AS confirmed,
    CAST(CASE WHEN count(deaths) = count(*) THEN sum(deaths) END AS BIGINT) AS deaths,
    CAST(CASE WHEN count(recovered) = count(*) THEN sum(recovered) END AS BIGINT) AS recovered FROM k WHERE date = (SELECT max(date) FROM k) GROUP BY country
)
SELECT CAST(row_number() OVER (ORDER BY confirmed DESC NULLS LAST, deaths DESC NULLS LAST, country) AS INTEGER) AS rank,
  country, confirmed, deaths, recovered,
  CAST(100 AS DOUBLE) * deaths / confirmed AS pct_deaths,
  CAST(100 AS DOUBLE) * recovered / confirmed AS pct_recovered
FROM t
