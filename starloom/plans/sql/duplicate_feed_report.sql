-- Rows, distinct rows and distinct first-column values of every source table.
SELECT 'rental' AS table_name, (SELECT count(*) FROM rental) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM rental) d) AS distinct_rows,
  (SELECT count(DISTINCT rental_id) FROM rental) AS distinct_ids
UNION ALL
SELECT 'payment' AS table_name, (SELECT count(*) FROM payment) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM payment) d) AS distinct_rows,
  (SELECT count(DISTINCT payment_id) FROM payment) AS distinct_ids
UNION ALL
SELECT 'inventory' AS table_name, (SELECT count(*) FROM inventory) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory) d) AS distinct_rows,
  (SELECT count(DISTINCT inventory_id) FROM inventory) AS distinct_ids
UNION ALL
SELECT 'film' AS table_name, (SELECT count(*) FROM film) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM film) d) AS distinct_rows,
  (SELECT count(DISTINCT film_id) FROM film) AS distinct_ids
UNION ALL
SELECT 'film_category' AS table_name, (SELECT count(*) FROM film_category) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM film_category) d) AS distinct_rows,
  (SELECT count(DISTINCT film_id) FROM film_category) AS distinct_ids
UNION ALL
SELECT 'category' AS table_name, (SELECT count(*) FROM category) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM category) d) AS distinct_rows,
  (SELECT count(DISTINCT category_id) FROM category) AS distinct_ids
UNION ALL
SELECT 'renter' AS table_name, (SELECT count(*) FROM renter) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM renter) d) AS distinct_rows,
  (SELECT count(DISTINCT customer_id) FROM renter) AS distinct_ids
UNION ALL
SELECT 'address' AS table_name, (SELECT count(*) FROM address) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM address) d) AS distinct_rows,
  (SELECT count(DISTINCT address_id) FROM address) AS distinct_ids
UNION ALL
SELECT 'staff' AS table_name, (SELECT count(*) FROM staff) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM staff) d) AS distinct_rows,
  (SELECT count(DISTINCT staff_id) FROM staff) AS distinct_ids
UNION ALL
SELECT 'actor' AS table_name, (SELECT count(*) FROM actor) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM actor) d) AS distinct_rows,
  (SELECT count(DISTINCT actor_id) FROM actor) AS distinct_ids
