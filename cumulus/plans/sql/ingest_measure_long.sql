SELECT 'confirmed' AS measure, country, subregion, date, lat, long, CAST(value AS BIGINT) AS value FROM c_long
UNION ALL
SELECT 'dead', country, subregion, date, lat, long, CAST(value AS BIGINT) FROM d_long
UNION ALL
SELECT 'recovered', country, subregion, date, lat, long, CAST(value AS BIGINT) FROM r_long
