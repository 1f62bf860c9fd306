SELECT country, subregion, date, lat, long, confirmed, deaths, recovered, new_confirmed, new_deaths, new_recovered, confirmed_inc, deaths_inc, recovered_inc, death_pct, recovery_pct FROM P WHERE month(date) = 4
