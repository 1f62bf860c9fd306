SELECT DISTINCT date FROM P
