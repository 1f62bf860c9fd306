SELECT country, subregion, date, key, value
FROM (SELECT country, subregion, date, confirmed, deaths, recovered, new_confirmed, new_deaths, new_recovered FROM P)
UNPIVOT INCLUDE NULLS (value FOR key IN (confirmed, deaths, recovered, new_confirmed, new_deaths, new_recovered))
