SELECT row_number() OVER (ORDER BY country, subregion, date NULLS LAST,
                                   new_deaths DESC NULLS LAST, new_confirmed DESC NULLS LAST,
                                   new_recovered DESC NULLS LAST, confirmed NULLS LAST,
                                   deaths NULLS LAST, recovered NULLS LAST) AS rank,
  country, subregion, date, confirmed, deaths, recovered, new_confirmed, new_deaths, new_recovered
FROM P WHERE new_confirmed < 0 OR new_deaths < 0 OR new_recovered < 0
