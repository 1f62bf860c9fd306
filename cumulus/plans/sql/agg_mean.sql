SELECT key, avg(CAST(value AS DOUBLE)) AS mean
FROM (SELECT confirmed, deaths, recovered, new_confirmed, new_deaths, new_recovered FROM P)
UNPIVOT INCLUDE NULLS (value FOR key IN (confirmed, deaths, recovered, new_confirmed, new_deaths, new_recovered))
GROUP BY key
