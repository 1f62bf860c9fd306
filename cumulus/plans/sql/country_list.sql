SELECT DISTINCT country FROM P
