-- Where each dimension load on an empty target stops: rows stored first and the stop row's label.
WITH o_dim_actor AS (SELECT *, row_number() OVER (ORDER BY actor_id NULLS LAST, first_name NULLS LAST, last_update NULLS LAST) AS pos,
  row_number() OVER (PARTITION BY actor_id ORDER BY first_name NULLS LAST, last_update NULLS LAST) AS k FROM actor),
o_dim_customer AS (SELECT *, row_number() OVER (ORDER BY customer_id NULLS LAST, first_name NULLS LAST, last_update NULLS LAST) AS pos,
  row_number() OVER (PARTITION BY customer_id ORDER BY first_name NULLS LAST, last_update NULLS LAST) AS k FROM renter),
o_dim_staff AS (SELECT *, row_number() OVER (ORDER BY staff_id NULLS LAST, first_name NULLS LAST, last_update NULLS LAST) AS pos,
  row_number() OVER (PARTITION BY staff_id ORDER BY first_name NULLS LAST, last_update NULLS LAST) AS k FROM staff),
o_dim_category AS (SELECT *, row_number() OVER (ORDER BY category_id NULLS LAST, name NULLS LAST, last_update NULLS LAST) AS pos,
  row_number() OVER (PARTITION BY category_id ORDER BY name NULLS LAST, last_update NULLS LAST) AS k FROM category),
o_dim_film AS (SELECT *, row_number() OVER (ORDER BY film_id NULLS LAST, title NULLS LAST, rental_rate NULLS LAST) AS pos,
  row_number() OVER (PARTITION BY film_id ORDER BY title NULLS LAST, rental_rate NULLS LAST) AS k FROM film),
addr AS (SELECT DISTINCT substr(address, 1, 50) AS t FROM address)
SELECT 'dim_actor' AS table_name,
  (SELECT count(*) FROM o_dim_actor WHERE pos < coalesce((SELECT min(pos) FROM o_dim_actor WHERE actor_id IS NULL OR first_name IS NULL OR last_update IS NULL OR k > 1), 9223372036854775807)) AS stored_rows,
  (SELECT 'ACTOR_ID ' || coalesce(CAST(actor_id AS VARCHAR), 'NULL') || chr(13) || chr(10) || 'FIRST_NAME ' || coalesce(substr(first_name, 1, 25), 'NULL')
   FROM o_dim_actor WHERE pos = (SELECT min(pos) FROM o_dim_actor WHERE actor_id IS NULL OR first_name IS NULL OR last_update IS NULL OR k > 1)) AS stop_label
UNION ALL
SELECT 'dim_customer' AS table_name,
  (SELECT count(*) FROM o_dim_customer WHERE pos < coalesce((SELECT min(pos) FROM o_dim_customer WHERE customer_id IS NULL OR first_name IS NULL OR last_update IS NULL OR k > 1), 9223372036854775807)) AS stored_rows,
  (SELECT 'CUSTOMER_ID ' || coalesce(CAST(customer_id AS VARCHAR), 'NULL') || chr(13) || chr(10) || 'FIRST_NAME ' || coalesce(substr(first_name, 1, 25), 'NULL')
   FROM o_dim_customer WHERE pos = (SELECT min(pos) FROM o_dim_customer WHERE customer_id IS NULL OR first_name IS NULL OR last_update IS NULL OR k > 1)) AS stop_label
UNION ALL
SELECT 'dim_staff' AS table_name,
  (SELECT count(*) FROM o_dim_staff WHERE pos < coalesce((SELECT min(pos) FROM o_dim_staff WHERE staff_id IS NULL OR first_name IS NULL OR last_update IS NULL OR k > 1), 9223372036854775807)) AS stored_rows,
  (SELECT 'STAFF_ID ' || coalesce(CAST(staff_id AS VARCHAR), 'NULL') || chr(13) || chr(10) || 'FIRST_NAME ' || coalesce(substr(first_name, 1, 25), 'NULL')
   FROM o_dim_staff WHERE pos = (SELECT min(pos) FROM o_dim_staff WHERE staff_id IS NULL OR first_name IS NULL OR last_update IS NULL OR k > 1)) AS stop_label
UNION ALL
SELECT 'dim_category' AS table_name,
  (SELECT count(*) FROM o_dim_category WHERE pos < coalesce((SELECT min(pos) FROM o_dim_category WHERE category_id IS NULL OR name IS NULL OR last_update IS NULL OR k > 1), 9223372036854775807)) AS stored_rows,
  (SELECT 'CATEGORY_ID ' || coalesce(CAST(category_id AS VARCHAR), 'NULL') || chr(13) || chr(10) || 'NAME ' || coalesce(substr(name, 1, 25), 'NULL')
   FROM o_dim_category WHERE pos = (SELECT min(pos) FROM o_dim_category WHERE category_id IS NULL OR name IS NULL OR last_update IS NULL OR k > 1)) AS stop_label
UNION ALL
SELECT 'dim_film' AS table_name,
  (SELECT count(*) FROM o_dim_film WHERE pos < coalesce((SELECT min(pos) FROM o_dim_film WHERE film_id IS NULL OR title IS NULL OR rental_rate IS NULL OR k > 1 OR abs(rental_rate) >= 100), 9223372036854775807)) AS stored_rows,
  (SELECT 'FILM_ID ' || coalesce(CAST(film_id AS VARCHAR), 'NULL') || chr(13) || chr(10) || 'TITLE ' || coalesce(substr(title, 1, 25), 'NULL')
   FROM o_dim_film WHERE pos = (SELECT min(pos) FROM o_dim_film WHERE film_id IS NULL OR title IS NULL OR rental_rate IS NULL OR k > 1 OR abs(rental_rate) >= 100)) AS stop_label
UNION ALL
SELECT 'dim_address', (SELECT count(*) FROM addr WHERE t IS NOT NULL),
  CASE WHEN EXISTS (SELECT 1 FROM addr WHERE t IS NULL) THEN 'ADDRESS NULL' END
