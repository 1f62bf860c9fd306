, k AS (
  SELECT *, count(*) OVER (PARTITION BY country, subregion, date) AS n_key FROM P
)
SELECT country, subregion, date, 'null_date' AS reason FROM k WHERE date IS NULL
UNION ALL SELECT country, subregion, date, 'null_measure' FROM k
  WHERE confirmed IS NULL OR deaths IS NULL OR recovered IS NULL
UNION ALL SELECT country, subregion, date, 'negative_total' FROM k
  WHERE confirmed < 0 OR deaths < 0 OR recovered < 0
UNION ALL SELECT country, subregion, date, 'negative_change' FROM k
  WHERE new_confirmed < 0 OR new_deaths < 0 OR new_recovered < 0
UNION ALL SELECT country, subregion, date, 'repeated_key' FROM k WHERE n_key > 1
