SELECT country, subregion, date, lat, long, confirmed, dead AS deaths, recovered FROM M
