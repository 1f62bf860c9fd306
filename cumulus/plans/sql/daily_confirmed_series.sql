SELECT date,
  CAST(CASE WHEN count(new_confirmed) = count(*) THEN sum(new_confirmed) END AS BIGINT) AS new_confirmed,
  CAST(floor((dayofyear(date) - 1) / 7) + 1 AS INTEGER) AS week
FROM P WHERE country = 'Marendia' AND date < (SELECT max(date) FROM P)
GROUP BY date
