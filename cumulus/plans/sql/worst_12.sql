, t AS (
  SELECT country, CAST(CASE WHEN count(confirmed) = count(*) THEN sum(confirmed) END AS BIGINT) AS confirmed
  FROM P WHERE date = (SELECT max(date) FROM P) GROUP BY country
)
SELECT country, confirmed, CAST(rank AS INTEGER) AS rank FROM (
  SELECT country, confirmed, rank() OVER (ORDER BY confirmed DESC) AS rank FROM t WHERE confirmed IS NOT NULL
) WHERE rank <= 12
