SELECT CASE WHEN country = 'Veltoria' THEN 'Veltoria' WHEN country <> 'Veltoria' THEN 'Not Veltoria' END AS cohort,
  date, CAST(CASE WHEN count(confirmed) = count(*) THEN sum(confirmed) END AS BIGINT) AS confirmed,
    CAST(CASE WHEN count(deaths) = count(*) THEN sum(deaths) END AS BIGINT) AS deaths,
    CAST(CASE WHEN count(recovered) = count(*) THEN sum(recovered) END AS BIGINT) AS recovered
FROM P GROUP BY 1, date
