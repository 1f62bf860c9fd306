SELECT key, CAST(min(value) AS DOUBLE) AS minimum, CAST(max(value) AS DOUBLE) AS maximum
FROM (SELECT confirmed, deaths, recovered, new_confirmed, new_deaths, new_recovered FROM P)
UNPIVOT INCLUDE NULLS (value FOR key IN (confirmed, deaths, recovered, new_confirmed, new_deaths, new_recovered))
GROUP BY key
