SELECT c.country, coalesce(m.status, 'other') AS status
FROM (SELECT DISTINCT country FROM P) c LEFT JOIN status_map m ON c.country = m.country
