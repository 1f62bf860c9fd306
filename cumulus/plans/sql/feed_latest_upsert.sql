SELECT country, subregion, report_date, last_update, report_id, confirmed, deaths, recovered,
  CAST(n_reports AS BIGINT) AS n_reports
FROM FL
