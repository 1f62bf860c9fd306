SELECT country, subregion, date, lat, long, confirmed, dead AS deaths, recovered,
  CASE WHEN confirmed > 0 THEN CAST(100 AS DOUBLE) * dead / confirmed WHEN confirmed <= 0 THEN 0.0 END AS death_pct,
  CASE WHEN confirmed > 0 THEN CAST(100 AS DOUBLE) * recovered / confirmed WHEN confirmed <= 0 THEN 0.0 END AS recovery_pct
FROM M
