SELECT key, quantile_cont(CAST(value AS DOUBLE), 0.75) - quantile_cont(CAST(value AS DOUBLE), 0.25) AS IQR
FROM (SELECT confirmed, deaths, recovered, new_confirmed, new_deaths, new_recovered FROM P)
UNPIVOT INCLUDE NULLS (value FOR key IN (confirmed, deaths, recovered, new_confirmed, new_deaths, new_recovered))
GROUP BY key
