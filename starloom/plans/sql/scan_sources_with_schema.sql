-- Row count and declared column count of every source table.
SELECT 'rental' AS table_name, count(*) AS row_count, CAST(7 AS INT) AS column_count FROM rental
UNION ALL
SELECT 'payment' AS table_name, count(*) AS row_count, CAST(7 AS INT) AS column_count FROM payment
UNION ALL
SELECT 'inventory' AS table_name, count(*) AS row_count, CAST(4 AS INT) AS column_count FROM inventory
UNION ALL
SELECT 'film' AS table_name, count(*) AS row_count, CAST(12 AS INT) AS column_count FROM film
UNION ALL
SELECT 'film_category' AS table_name, count(*) AS row_count, CAST(3 AS INT) AS column_count FROM film_category
UNION ALL
SELECT 'category' AS table_name, count(*) AS row_count, CAST(3 AS INT) AS column_count FROM category
UNION ALL
SELECT 'renter' AS table_name, count(*) AS row_count, CAST(9 AS INT) AS column_count FROM renter
UNION ALL
SELECT 'address' AS table_name, count(*) AS row_count, CAST(8 AS INT) AS column_count FROM address
UNION ALL
SELECT 'staff' AS table_name, count(*) AS row_count, CAST(9 AS INT) AS column_count FROM staff
UNION ALL
SELECT 'actor' AS table_name, count(*) AS row_count, CAST(4 AS INT) AS column_count FROM actor
