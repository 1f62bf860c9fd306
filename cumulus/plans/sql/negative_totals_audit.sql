SELECT row_number() OVER (ORDER BY deaths DESC NULLS LAST, confirmed DESC NULLS LAST,
                                   country, subregion, date NULLS LAST) AS rank,
  country, subregion, date, confirmed, deaths, recovered
FROM P WHERE confirmed < 0 OR deaths < 0 OR recovered < 0
