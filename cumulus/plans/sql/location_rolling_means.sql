, LR AS (
  -- Identical rows of a location collapse; distinct rows of one date follow their changes.
  SELECT country, subregion, date, new_confirmed, new_deaths, new_recovered, count(*) AS n
  FROM P GROUP BY ALL
),
LM AS (
  SELECT country, subregion, date, n,
    CASE WHEN count(new_confirmed) OVER w = 7 THEN sum(new_confirmed) OVER w / 7.0 END AS new_confirmed_rollmean_7,
    CASE WHEN count(new_deaths) OVER w = 7 THEN sum(new_deaths) OVER w / 7.0 END AS new_deaths_rollmean_7,
    CASE WHEN count(new_recovered) OVER w = 7 THEN sum(new_recovered) OVER w / 7.0 END AS new_recovered_rollmean_7
  FROM LR
  WINDOW w AS (PARTITION BY country, subregion
               ORDER BY date NULLS FIRST, new_confirmed NULLS FIRST, new_deaths NULLS FIRST,
                        new_recovered NULLS FIRST
               ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT country, subregion, date, new_confirmed_rollmean_7, new_deaths_rollmean_7,
       new_recovered_rollmean_7
FROM LM CROSS JOIN generate_series(1, LM.n) AS g(i)
