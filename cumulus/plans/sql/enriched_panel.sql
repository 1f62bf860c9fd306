SELECT * FROM P
