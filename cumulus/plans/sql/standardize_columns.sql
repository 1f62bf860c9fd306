SELECT * FROM confirmed_wide
