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
SELECT country, min(date) AS min_date, max(date) AS max_date,
  min(new_confirmed) AS min_value, max(new_confirmed) AS max_value,
  (SELECT min(new_confirmed) FROM s) AS shared_min_value,
  (SELECT max(new_confirmed) FROM s) AS shared_max_value
FROM s GROUP BY country
