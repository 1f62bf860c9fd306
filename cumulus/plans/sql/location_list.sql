SELECT DISTINCT country, subregion FROM P
