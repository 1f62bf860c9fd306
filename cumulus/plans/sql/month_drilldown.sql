SELECT country, subregion, date, confirmed, deaths, recovered, new_confirmed, new_deaths, new_recovered
FROM P WHERE country = 'Sundmark' AND month(date) = 4
