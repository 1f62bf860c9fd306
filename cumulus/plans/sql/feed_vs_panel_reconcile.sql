, pm AS (SELECT * FROM M WHERE date IN (SELECT DISTINCT report_date FROM FL))
SELECT coalesce(f.country, p.country) AS country, coalesce(f.subregion, p.subregion) AS subregion,
  coalesce(f.report_date, p.date) AS date,
  f.confirmed AS feed_confirmed, p.confirmed AS panel_confirmed,
  f.deaths AS feed_deaths, p.dead AS panel_dead,
  CASE WHEN f.country IS NOT NULL AND p.country IS NOT NULL
            AND f.confirmed IS NOT DISTINCT FROM p.confirmed AND f.deaths IS NOT DISTINCT FROM p.dead THEN 'match'
       WHEN f.country IS NOT NULL AND p.country IS NOT NULL THEN 'differ'
       WHEN f.country IS NOT NULL THEN 'feed_only' ELSE 'panel_only' END AS status
FROM FL f FULL OUTER JOIN pm p
  ON f.country = p.country AND f.subregion = p.subregion AND f.report_date = p.date
