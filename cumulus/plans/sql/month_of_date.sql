SELECT country, subregion, date, CAST(month(date) AS INTEGER) AS month FROM P
