SELECT CAST(count(*) AS BIGINT) AS n FROM (SELECT DISTINCT country FROM P)
