SELECT country, subregion, date,
  CASE WHEN country = 'Veltoria' THEN 'Veltoria' WHEN country <> 'Veltoria' THEN 'Not Veltoria' END AS cohort
FROM P
