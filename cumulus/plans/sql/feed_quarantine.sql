, q AS (SELECT DISTINCT report_id, country, coalesce(subregion, '') AS subregion, report_date, last_update,
  confirmed, deaths, recovered FROM incoming_reports)
, p AS (SELECT q.*, (SELECT max(o.report_date) FROM q o WHERE o.country = q.country AND o.subregion = q.subregion
  AND o.report_date < q.report_date) AS before FROM q)
, b AS (SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY country, subregion, report_date
  ORDER BY last_update DESC, report_id DESC) = 1)
, j AS (SELECT p.*, b.confirmed AS c, b.deaths AS d, b.recovered AS r FROM p LEFT JOIN b
  ON b.country = p.country AND b.subregion = p.subregion AND b.report_date = p.before)
SELECT report_id, country, subregion, report_date, last_update, 'negative_count' AS reason
FROM j WHERE confirmed < 0 OR deaths < 0 OR recovered < 0
UNION ALL
SELECT report_id, country, subregion, report_date, last_update, 'below_previous_day'
FROM j WHERE confirmed < c OR deaths < d OR recovered < r
UNION ALL
SELECT report_id, country, subregion, report_date, last_update, 'dated_after_update'
FROM j WHERE CAST(report_date AS TIMESTAMP) > last_update
