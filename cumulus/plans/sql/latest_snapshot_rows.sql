SELECT country, subregion, date, confirmed, deaths, recovered
FROM P WHERE date = (SELECT max(date) FROM P)
