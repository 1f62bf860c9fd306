SELECT province_state, country_region, lat, long, col AS day, value AS confirmed,
  CASE WHEN regexp_full_match(col, 'd_[0-9]{4}_[0-9]{2}_[0-9]{2}')
       THEN CAST(try_strptime(col, 'd_%Y_%m_%d') AS DATE) END AS date
FROM confirmed_wide UNPIVOT INCLUDE NULLS
     (value FOR col IN (COLUMNS(* EXCLUDE (province_state, country_region, lat, long))))
