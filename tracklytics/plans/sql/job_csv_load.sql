SELECT * FROM csv_listings
