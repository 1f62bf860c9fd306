SELECT CAST((SELECT count(*) FROM (SELECT DISTINCT country, subregion, date FROM P)) AS BIGINT) AS n,
       CAST((SELECT count(*) FROM P) AS BIGINT) AS n_rows
