SELECT * FROM store_hours
