SELECT country, subregion, date, lat, long, CAST(value AS BIGINT) AS confirmed FROM c_long
