SELECT country, subregion, date, CAST(floor((dayofyear(date) - 1) / 7) + 1 AS INTEGER) AS week FROM P
