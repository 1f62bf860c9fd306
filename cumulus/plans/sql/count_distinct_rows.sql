SELECT count(*) AS n FROM (SELECT DISTINCT country, date FROM P)
