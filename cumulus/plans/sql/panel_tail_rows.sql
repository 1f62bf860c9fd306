SELECT * FROM (
  SELECT row_number() OVER (ORDER BY country, subregion, date NULLS LAST) AS position,
    country, subregion, date, confirmed, deaths, recovered
  FROM P
) WHERE position > (SELECT count(*) FROM P) - 6
