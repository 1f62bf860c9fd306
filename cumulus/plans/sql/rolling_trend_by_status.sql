, t AS (
  SELECT country, CAST(CASE WHEN count(confirmed) = count(*) THEN sum(confirmed) END AS BIGINT) AS confirmed
  FROM P WHERE date = (SELECT max(date) FROM P) GROUP BY country
), top AS (
  SELECT country FROM (SELECT country, rank() OVER (ORDER BY confirmed DESC) AS rank FROM t WHERE confirmed IS NOT NULL)
  WHERE rank <= 20
), s AS (
  SELECT country, date,
    CAST(CASE WHEN count(new_confirmed) = count(*) THEN sum(new_confirmed) END AS BIGINT) AS new_confirmed
  FROM P WHERE country IN (SELECT country FROM top) GROUP BY country, date
)
SELECT s.country, s.date, coalesce(m.status, 'other') AS status, s.new_confirmed,
  CASE WHEN count(s.new_confirmed) OVER w = 7 THEN sum(s.new_confirmed) OVER w / 7.0 END AS new_confirmed_rollmean_7
FROM s LEFT JOIN status_map m ON s.country = m.country
WINDOW w AS (PARTITION BY s.country ORDER BY s.date NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
