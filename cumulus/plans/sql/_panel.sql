-- Shared definitions: long measures, merged panel M and enriched panel P.
WITH
c_long AS (
  SELECT country_region AS country, coalesce(province_state, '') AS subregion,
         CASE WHEN regexp_full_match(col, 'd_[0-9]{4}_[0-9]{2}_[0-9]{2}')
              THEN CAST(try_strptime(col, 'd_%Y_%m_%d') AS DATE) END AS date,
         lat, long, value
  FROM confirmed_wide UNPIVOT INCLUDE NULLS
       (value FOR col IN (COLUMNS(* EXCLUDE (province_state, country_region, lat, long))))
),
d_long AS (
  SELECT country_region AS country, coalesce(province_state, '') AS subregion,
         CASE WHEN regexp_full_match(col, 'd_[0-9]{4}_[0-9]{2}_[0-9]{2}')
              THEN CAST(try_strptime(col, 'd_%Y_%m_%d') AS DATE) END AS date,
         lat, long, value
  FROM deaths_wide UNPIVOT INCLUDE NULLS
       (value FOR col IN (COLUMNS(* EXCLUDE (province_state, country_region, lat, long))))
),
r_long AS (
  SELECT country_region AS country, coalesce(province_state, '') AS subregion,
         CASE WHEN regexp_full_match(col, 'd_[0-9]{4}_[0-9]{2}_[0-9]{2}')
              THEN CAST(try_strptime(col, 'd_%Y_%m_%d') AS DATE) END AS date,
         lat, long, value
  FROM recovered_wide UNPIVOT INCLUDE NULLS
       (value FOR col IN (COLUMNS(* EXCLUDE (province_state, country_region, lat, long))))
),
M AS (
  SELECT c.country, c.subregion, c.date, c.lat, c.long,
         CAST(c.value AS BIGINT) AS confirmed, CAST(d.value AS BIGINT) AS dead,
         CAST(r.value AS BIGINT) AS recovered
  FROM c_long c
  LEFT JOIN d_long d ON c.country IS NOT DISTINCT FROM d.country
       AND c.subregion IS NOT DISTINCT FROM d.subregion AND c.date IS NOT DISTINCT FROM d.date
  LEFT JOIN r_long r ON c.country IS NOT DISTINCT FROM r.country
       AND c.subregion IS NOT DISTINCT FROM r.subregion AND c.date IS NOT DISTINCT FROM r.date
),
-- P numbers each wide row, collapses identical rows of a location into
-- variants with a copy count, and orders a location's rows on a date by
-- confirmed, dead, then recovered copy: copies of one variant adjacent,
-- variants ordered by coordinates, then which values are NULL, then the
-- values (NULL read as 0). prev(x) is the row before in (date, copy) order.
c_num AS (SELECT row_number() OVER () AS rid, * FROM confirmed_wide),
d_num AS (SELECT row_number() OVER () AS rid, * FROM deaths_wide),
r_num AS (SELECT row_number() OVER () AS rid, * FROM recovered_wide),
c_ser AS (
  SELECT rid, country_region AS country, coalesce(province_state, '') AS subregion, lat, long,
         list(CAST(value AS BIGINT) ORDER BY col) AS s
  FROM c_num UNPIVOT INCLUDE NULLS
       (value FOR col IN (COLUMNS(* EXCLUDE (rid, province_state, country_region, lat, long))))
  GROUP BY ALL
),
d_ser AS (
  SELECT rid, country_region AS country, coalesce(province_state, '') AS subregion,
         list(CAST(value AS BIGINT) ORDER BY col) AS s
  FROM d_num UNPIVOT INCLUDE NULLS
       (value FOR col IN (COLUMNS(* EXCLUDE (rid, province_state, country_region, lat, long))))
  GROUP BY ALL
),
r_ser AS (
  SELECT rid, country_region AS country, coalesce(province_state, '') AS subregion,
         list(CAST(value AS BIGINT) ORDER BY col) AS s
  FROM r_num UNPIVOT INCLUDE NULLS
       (value FOR col IN (COLUMNS(* EXCLUDE (rid, province_state, country_region, lat, long))))
  GROUP BY ALL
),
c_var AS (SELECT country, subregion, lat, long, s, count(*) AS n,
                 list_transform(s, lambda x: x IS NULL) AS k1, list_transform(s, lambda x: coalesce(x, 0)) AS k2
          FROM c_ser GROUP BY country, subregion, lat, long, s),
d_var AS (SELECT country, subregion, s, count(*) AS n,
                 list_transform(s, lambda x: x IS NULL) AS k1, list_transform(s, lambda x: coalesce(x, 0)) AS k2
          FROM d_ser GROUP BY country, subregion, s),
r_var AS (SELECT country, subregion, s, count(*) AS n,
                 list_transform(s, lambda x: x IS NULL) AS k1, list_transform(s, lambda x: coalesce(x, 0)) AS k2
          FROM r_ser GROUP BY country, subregion, s),
day_list AS (SELECT list(DISTINCT date ORDER BY date) AS days FROM c_long),
copies AS (
  SELECT c.country, c.subregion, c.lat, c.long, c.s AS cs, d.s AS ds, r.s AS rs,
         c.k1 AS ck1, c.k2 AS ck2, d.k1 AS dk1, d.k2 AS dk2, r.k1 AS rk1, r.k2 AS rk2,
         ci.i AS cc, di.i AS dc, ri.i AS rc
  FROM c_var c
  LEFT JOIN d_var d ON c.country IS NOT DISTINCT FROM d.country AND c.subregion = d.subregion
  LEFT JOIN r_var r ON c.country IS NOT DISTINCT FROM r.country AND c.subregion = r.subregion
  CROSS JOIN generate_series(1, c.n) AS ci(i)
  CROSS JOIN generate_series(1, coalesce(d.n, 1)) AS di(i)
  CROSS JOIN generate_series(1, coalesce(r.n, 1)) AS ri(i)
),
copy_days AS (
  SELECT country, subregion, lat, long, ck1, ck2, cc, dk1, dk2, dc, rk1, rk2, rc,
         day_list.days[g.i] AS date, cs[g.i] AS confirmed, ds[g.i] AS dead, rs[g.i] AS recovered
  FROM copies CROSS JOIN day_list CROSS JOIN generate_series(1, len(copies.cs)) AS g(i)
),
P AS (
  SELECT country, subregion, date, lat, long, confirmed, dead AS deaths, recovered,
         confirmed - lag(confirmed) OVER w AS new_confirmed,
         dead - lag(dead) OVER w AS new_deaths,
         recovered - lag(recovered) OVER w AS new_recovered,
         100 * (CAST(confirmed AS DOUBLE) / lag(confirmed) OVER w - 1) AS confirmed_inc,
         100 * (CAST(dead AS DOUBLE) / lag(dead) OVER w - 1) AS deaths_inc,
         100 * (CAST(recovered AS DOUBLE) / lag(recovered) OVER w - 1) AS recovered_inc,
         CASE WHEN confirmed > 0 THEN CAST(100 AS DOUBLE) * dead / confirmed WHEN confirmed <= 0 THEN 0.0 END AS death_pct,
         CASE WHEN confirmed > 0 THEN CAST(100 AS DOUBLE) * recovered / confirmed WHEN confirmed <= 0 THEN 0.0 END AS recovery_pct
  FROM copy_days
  WINDOW w AS (PARTITION BY country, subregion
               ORDER BY date NULLS FIRST, lat NULLS FIRST, long NULLS FIRST, ck1, ck2, cc,
                        dk1 NULLS FIRST, dk2 NULLS FIRST, dc, rk1 NULLS FIRST, rk2 NULLS FIRST, rc)
),
F AS (
  SELECT report_id, country, coalesce(subregion, '') AS subregion, report_date, last_update,
         confirmed, deaths, recovered
  FROM case_reports
),
FL AS (
  SELECT country, subregion, report_date, last_update, report_id, confirmed, deaths, recovered,
         n_reports
  FROM (
    SELECT *, row_number() OVER (PARTITION BY country, subregion, report_date
                                 ORDER BY last_update DESC, report_id DESC) AS rn,
           count(DISTINCT report_id) OVER (PARTITION BY country, subregion, report_date) AS n_reports
    FROM F
  ) WHERE rn = 1
)
