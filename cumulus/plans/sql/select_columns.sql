SELECT country, subregion, date, confirmed, deaths, recovered FROM P
