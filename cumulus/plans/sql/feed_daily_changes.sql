SELECT country, subregion, report_date,
  confirmed - lag(confirmed) OVER w AS new_confirmed,
  deaths - lag(deaths) OVER w AS new_deaths,
  recovered - lag(recovered) OVER w AS new_recovered,
  CAST(report_date - lag(report_date) OVER w AS INTEGER) AS gap_days
FROM FL WINDOW w AS (PARTITION BY country, subregion ORDER BY report_date)
