, t AS (
  SELECT country, CAST(CASE WHEN count(confirmed) = count(*) THEN sum(confirmed) END AS BIGINT) AS confirmed,
    CAST(CASE WHEN count(deaths) = count(*) THEN sum(deaths) END AS BIGINT) AS deaths,
    CAST(CASE WHEN count(recovered) = count(*) THEN sum(recovered) END AS BIGINT) AS recovered
  FROM P WHERE date = (SELECT max(date) FROM P) GROUP BY country
)
SELECT t.country, t.confirmed, t.deaths, t.recovered, coalesce(m.status, 'other') AS status
FROM t LEFT JOIN status_map m ON t.country = m.country
