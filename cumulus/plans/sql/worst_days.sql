, t AS (SELECT country, date, CAST(CASE WHEN count(new_confirmed) = count(*) THEN sum(new_confirmed) END AS BIGINT) AS new_confirmed,
    CAST(CASE WHEN count(new_deaths) = count(*) THEN sum(new_deaths) END AS BIGINT) AS new_deaths,
    CAST(CASE WHEN count(new_recovered) = count(*) THEN sum(new_recovered) END AS BIGINT) AS new_recovered FROM P GROUP BY country, date)
SELECT CAST(rank AS INTEGER) AS rank, country, date, new_confirmed, new_deaths, new_recovered FROM (
  SELECT row_number() OVER (ORDER BY new_deaths DESC NULLS LAST, new_confirmed DESC NULLS LAST,
                                     country, date NULLS LAST) AS rank, *
  FROM t) WHERE rank <= 25
