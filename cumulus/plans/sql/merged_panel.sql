SELECT country, subregion, date, lat, long, confirmed, dead, recovered FROM M
