SELECT country, subregion, date, lat, long, confirmed, deaths, recovered, new_confirmed, new_deaths, new_recovered, confirmed_inc, deaths_inc, recovered_inc, death_pct, recovery_pct FROM P
WHERE confirmed < 0 OR deaths < 0 OR recovered < 0 OR new_confirmed < 0 OR new_deaths < 0 OR new_recovered < 0
