, dup AS (
  SELECT 'confirmed_wide' AS table_name, country_region AS country, coalesce(province_state, '') AS subregion,
         count(*) AS n_rows FROM confirmed_wide GROUP BY 1, 2, 3 HAVING count(*) > 1
  UNION ALL
  SELECT 'deaths_wide', country_region, coalesce(province_state, ''), count(*)
  FROM deaths_wide GROUP BY 1, 2, 3 HAVING count(*) > 1
  UNION ALL
  SELECT 'recovered_wide', country_region, coalesce(province_state, ''), count(*)
  FROM recovered_wide GROUP BY 1, 2, 3 HAVING count(*) > 1
), variants AS (
  SELECT 'confirmed_wide' AS table_name, country_region AS country, coalesce(province_state, '') AS subregion,
         count(*) AS n FROM (SELECT DISTINCT * FROM confirmed_wide) GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'deaths_wide', country_region, coalesce(province_state, ''), count(*)
  FROM (SELECT DISTINCT * FROM deaths_wide) GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'recovered_wide', country_region, coalesce(province_state, ''), count(*)
  FROM (SELECT DISTINCT * FROM recovered_wide) GROUP BY 1, 2, 3
)
SELECT d.table_name, d.country, d.subregion, CAST(d.n_rows AS BIGINT) AS n_rows, v.n = 1 AS identical
FROM dup d JOIN variants v USING (table_name, country, subregion)
