SELECT DISTINCT country, subregion, lat, long FROM P
