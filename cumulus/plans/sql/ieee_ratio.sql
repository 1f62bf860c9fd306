SELECT country, subregion, date, CAST(100 AS DOUBLE) * deaths / confirmed AS pct_deaths FROM P
