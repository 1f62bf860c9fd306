SELECT country, subregion, date, deaths, CAST(rank AS INTEGER) AS rank FROM (
  SELECT country, subregion, date, deaths, rank() OVER (ORDER BY deaths DESC) AS rank
  FROM P WHERE date = (SELECT max(date) FROM P) AND deaths IS NOT NULL
) WHERE rank <= 20
