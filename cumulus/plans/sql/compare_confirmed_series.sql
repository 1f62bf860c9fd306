SELECT country, date,
  CAST(CASE WHEN count(confirmed) = count(*) THEN sum(confirmed) END AS BIGINT) AS confirmed
FROM P
WHERE country IN ('Veltoria', 'Quellan', 'Tiberra', 'Sundmark', 'Norvask', 'Marendia', 'Kavarro')
  AND date < (SELECT max(date) FROM P)
GROUP BY country, date
