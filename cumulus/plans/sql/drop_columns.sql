SELECT country, subregion, date, confirmed, dead, recovered FROM M
