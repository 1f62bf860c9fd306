, lc AS (SELECT DISTINCT country_region AS country, coalesce(province_state, '') AS subregion FROM confirmed_wide),
ld AS (SELECT DISTINCT country_region AS country, coalesce(province_state, '') AS subregion FROM deaths_wide),
lr AS (SELECT DISTINCT country_region AS country, coalesce(province_state, '') AS subregion FROM recovered_wide)
SELECT 'deaths_wide' AS other_table, 'only_confirmed' AS side, * FROM (SELECT * FROM lc EXCEPT SELECT * FROM ld)
UNION ALL SELECT 'deaths_wide', 'only_other', * FROM (SELECT * FROM ld EXCEPT SELECT * FROM lc)
UNION ALL SELECT 'recovered_wide', 'only_confirmed', * FROM (SELECT * FROM lc EXCEPT SELECT * FROM lr)
UNION ALL SELECT 'recovered_wide', 'only_other', * FROM (SELECT * FROM lr EXCEPT SELECT * FROM lc)
