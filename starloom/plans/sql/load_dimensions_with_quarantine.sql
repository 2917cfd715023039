-- Quarantine of the five keyed loads: every NULL, out-of-range or repeated-key source row with its label.
SELECT 'dim_actor' AS table_name, actor_id AS key_value, CASE WHEN actor_id IS NULL OR first_name IS NULL OR last_update IS NULL THEN 'null' ELSE 'repeated key' END AS reason,
  'ACTOR_ID ' || coalesce(CAST(actor_id AS VARCHAR), 'NULL') || chr(13) || chr(10) || 'FIRST_NAME ' || coalesce(substr(first_name, 1, 25), 'NULL') AS label
FROM (SELECT *, (actor_id IS NULL OR first_name IS NULL OR last_update IS NULL) AS bad, row_number() OVER (PARTITION BY actor_id, (actor_id IS NULL OR first_name IS NULL OR last_update IS NULL) ORDER BY first_name, last_update) AS rn FROM actor) t
WHERE bad OR rn > 1
UNION ALL
SELECT 'dim_customer' AS table_name, customer_id AS key_value, CASE WHEN customer_id IS NULL OR first_name IS NULL OR last_update IS NULL THEN 'null' ELSE 'repeated key' END AS reason,
  'CUSTOMER_ID ' || coalesce(CAST(customer_id AS VARCHAR), 'NULL') || chr(13) || chr(10) || 'FIRST_NAME ' || coalesce(substr(first_name, 1, 25), 'NULL') AS label
FROM (SELECT *, (customer_id IS NULL OR first_name IS NULL OR last_update IS NULL) AS bad, row_number() OVER (PARTITION BY customer_id, (customer_id IS NULL OR first_name IS NULL OR last_update IS NULL) ORDER BY first_name, last_update) AS rn FROM renter) t
WHERE bad OR rn > 1
UNION ALL
SELECT 'dim_staff' AS table_name, staff_id AS key_value, CASE WHEN staff_id IS NULL OR first_name IS NULL OR last_update IS NULL THEN 'null' ELSE 'repeated key' END AS reason,
  'STAFF_ID ' || coalesce(CAST(staff_id AS VARCHAR), 'NULL') || chr(13) || chr(10) || 'FIRST_NAME ' || coalesce(substr(first_name, 1, 25), 'NULL') AS label
FROM (SELECT *, (staff_id IS NULL OR first_name IS NULL OR last_update IS NULL) AS bad, row_number() OVER (PARTITION BY staff_id, (staff_id IS NULL OR first_name IS NULL OR last_update IS NULL) ORDER BY first_name, last_update) AS rn FROM staff) t
WHERE bad OR rn > 1
UNION ALL
SELECT 'dim_category' AS table_name, category_id AS key_value, CASE WHEN category_id IS NULL OR name IS NULL OR last_update IS NULL THEN 'null' ELSE 'repeated key' END AS reason,
  'CATEGORY_ID ' || coalesce(CAST(category_id AS VARCHAR), 'NULL') || chr(13) || chr(10) || 'NAME ' || coalesce(substr(name, 1, 25), 'NULL') AS label
FROM (SELECT *, (category_id IS NULL OR name IS NULL OR last_update IS NULL) AS bad, row_number() OVER (PARTITION BY category_id, (category_id IS NULL OR name IS NULL OR last_update IS NULL) ORDER BY name, last_update) AS rn FROM category) t
WHERE bad OR rn > 1
UNION ALL
SELECT 'dim_film' AS table_name, film_id AS key_value, CASE WHEN film_id IS NULL OR title IS NULL OR rental_rate IS NULL THEN 'null' WHEN abs(rental_rate) >= 100 THEN 'out of range' ELSE 'repeated key' END AS reason,
  'FILM_ID ' || coalesce(CAST(film_id AS VARCHAR), 'NULL') || chr(13) || chr(10) || 'TITLE ' || coalesce(substr(title, 1, 25), 'NULL') AS label
FROM (SELECT *, (film_id IS NULL OR title IS NULL OR rental_rate IS NULL OR abs(rental_rate) >= 100) AS bad, row_number() OVER (PARTITION BY film_id, (film_id IS NULL OR title IS NULL OR rental_rate IS NULL OR abs(rental_rate) >= 100) ORDER BY title, rental_rate) AS rn FROM film) t
WHERE bad OR rn > 1
