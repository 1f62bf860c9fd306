, k AS (
  SELECT report_date, country, subregion, count(*) AS n_rows, count(DISTINCT report_id) AS ids
  FROM F GROUP BY report_date, country, subregion
)
SELECT report_date, CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(ids) AS BIGINT) AS n_reports,
  CAST(sum(n_rows) - sum(ids) AS BIGINT) AS n_copies, CAST(count(*) AS BIGINT) AS n_keys,
  CAST(count(*) FILTER (WHERE ids > 1) AS BIGINT) AS n_revised
FROM k GROUP BY report_date
