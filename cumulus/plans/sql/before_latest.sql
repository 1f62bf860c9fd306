SELECT country, subregion, date, lat, long, confirmed, deaths, recovered, new_confirmed, new_deaths, new_recovered, confirmed_inc, deaths_inc, recovered_inc, death_pct, recovery_pct FROM P WHERE country IN ('Veltoria', 'Quellan', 'Tiberra', 'Sundmark', 'Norvask', 'Marendia', 'Kavarro') AND date < (SELECT max(date) FROM P)
