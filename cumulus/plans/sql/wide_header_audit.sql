SELECT table_name, CAST(column_index AS INTEGER) AS position, column_name,
  CASE WHEN column_name IN ('province_state', 'country_region', 'lat', 'long') THEN 'identifier'
       WHEN regexp_full_match(column_name, 'd_[0-9]{4}_[0-9]{2}_[0-9]{2}')
            AND try_strptime(column_name, 'd_%Y_%m_%d') IS NOT NULL THEN 'date'
       ELSE 'invalid' END AS role,
  CASE WHEN column_name NOT IN ('province_state', 'country_region', 'lat', 'long')
        AND regexp_full_match(column_name, 'd_[0-9]{4}_[0-9]{2}_[0-9]{2}')
       THEN CAST(try_strptime(column_name, 'd_%Y_%m_%d') AS DATE) END AS date
FROM duckdb_columns()
WHERE table_name IN ('confirmed_wide', 'deaths_wide', 'recovered_wide')
