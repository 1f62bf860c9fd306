, t AS (SELECT country, CAST(CASE WHEN count(confirmed) = count(*) THEN sum(confirmed) END AS BIGINT) AS confirmed,
    CAST(CASE WHEN count(deaths) = count(*) THEN sum(deaths) END AS BIGINT) AS deaths,
    CAST(CASE WHEN count(recovered) = count(*) THEN sum(recovered) END AS BIGINT) AS recovered FROM P WHERE date = (SELECT max(date) FROM P) GROUP BY country),
top AS (SELECT * FROM t ORDER BY confirmed DESC NULLS LAST, deaths DESC NULLS LAST, country LIMIT 15)
SELECT country, confirmed, deaths, recovered,
  CAST(row_number() OVER (ORDER BY confirmed ASC NULLS LAST, country) AS INTEGER) AS position
FROM top
