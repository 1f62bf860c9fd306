SELECT country, subregion, lat, long, date, CAST(value AS BIGINT) AS confirmed FROM c_long
