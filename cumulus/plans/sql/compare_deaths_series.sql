SELECT country, date,
  CAST(CASE WHEN count(deaths) = count(*) THEN sum(deaths) END AS BIGINT) AS deaths
FROM P
WHERE country IN ('Veltoria', 'Quellan', 'Tiberra', 'Sundmark', 'Norvask', 'Marendia', 'Kavarro')
  AND date < (SELECT max(date) FROM P)
GROUP BY country, date
