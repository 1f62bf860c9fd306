, r AS (SELECT DISTINCT * FROM F)
SELECT report_id, country, subregion, report_date, last_update,
  CAST(floor((epoch_us(last_update) - epoch_us(CAST(report_date AS TIMESTAMP))) / 86400000000) AS INTEGER) AS delay_days,
  EXISTS (SELECT 1 FROM r o WHERE o.country = r.country AND o.subregion = r.subregion
          AND o.report_date = r.report_date
          AND (o.last_update > r.last_update OR (o.last_update = r.last_update AND o.report_id > r.report_id))
  ) AS superseded
FROM r
WHERE last_update >= CAST(report_date AS TIMESTAMP) + INTERVAL 3 DAY
