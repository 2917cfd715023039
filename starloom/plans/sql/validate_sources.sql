-- Every NULL, repeated key and out-of-range number in the six dimension sources.
SELECT 'actor' AS table_name, actor_id AS key_value, 'not_null' AS check_name, 'actor_id' AS column_name, count(*) AS violations FROM actor WHERE actor_id IS NULL GROUP BY actor_id
UNION ALL
SELECT 'actor' AS table_name, actor_id AS key_value, 'not_null' AS check_name, 'first_name' AS column_name, count(*) AS violations FROM actor WHERE first_name IS NULL GROUP BY actor_id
UNION ALL
SELECT 'actor' AS table_name, actor_id AS key_value, 'not_null' AS check_name, 'last_update' AS column_name, count(*) AS violations FROM actor WHERE last_update IS NULL GROUP BY actor_id
UNION ALL
SELECT 'actor', actor_id, 'repeated_key', 'actor_id', count(*) FROM actor WHERE actor_id IS NOT NULL GROUP BY actor_id HAVING count(*) > 1
UNION ALL
SELECT 'renter' AS table_name, customer_id AS key_value, 'not_null' AS check_name, 'customer_id' AS column_name, count(*) AS violations FROM renter WHERE customer_id IS NULL GROUP BY customer_id
UNION ALL
SELECT 'renter' AS table_name, customer_id AS key_value, 'not_null' AS check_name, 'first_name' AS column_name, count(*) AS violations FROM renter WHERE first_name IS NULL GROUP BY customer_id
UNION ALL
SELECT 'renter' AS table_name, customer_id AS key_value, 'not_null' AS check_name, 'last_update' AS column_name, count(*) AS violations FROM renter WHERE last_update IS NULL GROUP BY customer_id
UNION ALL
SELECT 'renter', customer_id, 'repeated_key', 'customer_id', count(*) FROM renter WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'staff' AS table_name, staff_id AS key_value, 'not_null' AS check_name, 'staff_id' AS column_name, count(*) AS violations FROM staff WHERE staff_id IS NULL GROUP BY staff_id
UNION ALL
SELECT 'staff' AS table_name, staff_id AS key_value, 'not_null' AS check_name, 'first_name' AS column_name, count(*) AS violations FROM staff WHERE first_name IS NULL GROUP BY staff_id
UNION ALL
SELECT 'staff' AS table_name, staff_id AS key_value, 'not_null' AS check_name, 'last_update' AS column_name, count(*) AS violations FROM staff WHERE last_update IS NULL GROUP BY staff_id
UNION ALL
SELECT 'staff', staff_id, 'repeated_key', 'staff_id', count(*) FROM staff WHERE staff_id IS NOT NULL GROUP BY staff_id HAVING count(*) > 1
UNION ALL
SELECT 'category' AS table_name, category_id AS key_value, 'not_null' AS check_name, 'category_id' AS column_name, count(*) AS violations FROM category WHERE category_id IS NULL GROUP BY category_id
UNION ALL
SELECT 'category' AS table_name, category_id AS key_value, 'not_null' AS check_name, 'name' AS column_name, count(*) AS violations FROM category WHERE name IS NULL GROUP BY category_id
UNION ALL
SELECT 'category' AS table_name, category_id AS key_value, 'not_null' AS check_name, 'last_update' AS column_name, count(*) AS violations FROM category WHERE last_update IS NULL GROUP BY category_id
UNION ALL
SELECT 'category', category_id, 'repeated_key', 'category_id', count(*) FROM category WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1
UNION ALL
SELECT 'film' AS table_name, film_id AS key_value, 'not_null' AS check_name, 'film_id' AS column_name, count(*) AS violations FROM film WHERE film_id IS NULL GROUP BY film_id
UNION ALL
SELECT 'film' AS table_name, film_id AS key_value, 'not_null' AS check_name, 'title' AS column_name, count(*) AS violations FROM film WHERE title IS NULL GROUP BY film_id
UNION ALL
SELECT 'film' AS table_name, film_id AS key_value, 'not_null' AS check_name, 'rental_rate' AS column_name, count(*) AS violations FROM film WHERE rental_rate IS NULL GROUP BY film_id
UNION ALL
SELECT 'film', film_id, 'repeated_key', 'film_id', count(*) FROM film WHERE film_id IS NOT NULL GROUP BY film_id HAVING count(*) > 1
UNION ALL
SELECT 'film', film_id, 'out_of_range', 'rental_rate', count(*) FROM film WHERE abs(rental_rate) >= 100 GROUP BY film_id
UNION ALL
SELECT 'address' AS table_name, address_id AS key_value, 'not_null' AS check_name, 'address' AS column_name, count(*) AS violations FROM address WHERE address IS NULL GROUP BY address_id
