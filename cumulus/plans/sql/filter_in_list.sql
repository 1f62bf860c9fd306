SELECT country, subregion, date, lat, long, confirmed, deaths, recovered, new_confirmed, new_deaths, new_recovered, confirmed_inc, deaths_inc, recovered_inc, death_pct, recovery_pct FROM P WHERE country IN ('Veltoria', 'Marendia', 'Quellan', 'Sundmark', 'Ostrelia', 'Kavarro', 'Tiberra', 'Norvask', 'Ærøvik', 'São Velmar', 'Kestrel, Republic of', 'Dunhallow', 'Ysmir')
