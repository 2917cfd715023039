-- Row counts after loading an extract of rows written before 2007 (category and staff whole), then
-- loading again from the full sources: insert-only dimensions and calendar grow, the fact is replaced.
WITH e_actor AS (SELECT actor_id, first_name, last_update FROM actor WHERE last_update < TIMESTAMP '2007-01-01 00:00:00'),
o1_actor AS (SELECT *, row_number() OVER (ORDER BY actor_id NULLS LAST, first_name NULLS LAST, last_update NULLS LAST) AS pos,
    row_number() OVER (PARTITION BY actor_id ORDER BY first_name NULLS LAST, last_update NULLS LAST) AS k FROM e_actor),
s1_actor AS (SELECT * FROM o1_actor WHERE pos < coalesce((SELECT min(pos) FROM o1_actor WHERE actor_id IS NULL OR first_name IS NULL OR last_update IS NULL OR k > 1), 9223372036854775807)),
n2_actor AS (SELECT actor_id, first_name, last_update FROM actor f
    WHERE NOT EXISTS (SELECT 1 FROM s1_actor s WHERE s.actor_id = f.actor_id)),
o2_actor AS (SELECT *, row_number() OVER (ORDER BY actor_id NULLS LAST, first_name NULLS LAST, last_update NULLS LAST) AS pos,
    row_number() OVER (PARTITION BY actor_id ORDER BY first_name NULLS LAST, last_update NULLS LAST) AS k FROM n2_actor),
s2_actor AS (SELECT * FROM o2_actor WHERE pos < coalesce((SELECT min(pos) FROM o2_actor WHERE actor_id IS NULL OR first_name IS NULL OR last_update IS NULL OR k > 1), 9223372036854775807)),
e_customer AS (SELECT customer_id, first_name, last_update FROM renter WHERE last_update < TIMESTAMP '2007-01-01 00:00:00'),
o1_customer AS (SELECT *, row_number() OVER (ORDER BY customer_id NULLS LAST, first_name NULLS LAST, last_update NULLS LAST) AS pos,
    row_number() OVER (PARTITION BY customer_id ORDER BY first_name NULLS LAST, last_update NULLS LAST) AS k FROM e_customer),
s1_customer AS (SELECT * FROM o1_customer WHERE pos < coalesce((SELECT min(pos) FROM o1_customer WHERE customer_id IS NULL OR first_name IS NULL OR last_update IS NULL OR k > 1), 9223372036854775807)),
n2_customer AS (SELECT customer_id, first_name, last_update FROM renter f
    WHERE NOT EXISTS (SELECT 1 FROM s1_customer s WHERE s.customer_id = f.customer_id)),
o2_customer AS (SELECT *, row_number() OVER (ORDER BY customer_id NULLS LAST, first_name NULLS LAST, last_update NULLS LAST) AS pos,
    row_number() OVER (PARTITION BY customer_id ORDER BY first_name NULLS LAST, last_update NULLS LAST) AS k FROM n2_customer),
s2_customer AS (SELECT * FROM o2_customer WHERE pos < coalesce((SELECT min(pos) FROM o2_customer WHERE customer_id IS NULL OR first_name IS NULL OR last_update IS NULL OR k > 1), 9223372036854775807)),
e_staff AS (SELECT staff_id, first_name, last_update FROM staff),
o1_staff AS (SELECT *, row_number() OVER (ORDER BY staff_id NULLS LAST, first_name NULLS LAST, last_update NULLS LAST) AS pos,
    row_number() OVER (PARTITION BY staff_id ORDER BY first_name NULLS LAST, last_update NULLS LAST) AS k FROM e_staff),
s1_staff AS (SELECT * FROM o1_staff WHERE pos < coalesce((SELECT min(pos) FROM o1_staff WHERE staff_id IS NULL OR first_name IS NULL OR last_update IS NULL OR k > 1), 9223372036854775807)),
n2_staff AS (SELECT staff_id, first_name, last_update FROM staff f
    WHERE NOT EXISTS (SELECT 1 FROM s1_staff s WHERE s.staff_id = f.staff_id)),
o2_staff AS (SELECT *, row_number() OVER (ORDER BY staff_id NULLS LAST, first_name NULLS LAST, last_update NULLS LAST) AS pos,
    row_number() OVER (PARTITION BY staff_id ORDER BY first_name NULLS LAST, last_update NULLS LAST) AS k FROM n2_staff),
s2_staff AS (SELECT * FROM o2_staff WHERE pos < coalesce((SELECT min(pos) FROM o2_staff WHERE staff_id IS NULL OR first_name IS NULL OR last_update IS NULL OR k > 1), 9223372036854775807)),
e_category AS (SELECT category_id, name, last_update FROM category),
o1_category AS (SELECT *, row_number() OVER (ORDER BY category_id NULLS LAST, name NULLS LAST, last_update NULLS LAST) AS pos,
    row_number() OVER (PARTITION BY category_id ORDER BY name NULLS LAST, last_update NULLS LAST) AS k FROM e_category),
s1_category AS (SELECT * FROM o1_category WHERE pos < coalesce((SELECT min(pos) FROM o1_category WHERE category_id IS NULL OR name IS NULL OR last_update IS NULL OR k > 1), 9223372036854775807)),
n2_category AS (SELECT category_id, name, last_update FROM category f
    WHERE NOT EXISTS (SELECT 1 FROM s1_category s WHERE s.category_id = f.category_id)),
o2_category AS (SELECT *, row_number() OVER (ORDER BY category_id NULLS LAST, name NULLS LAST, last_update NULLS LAST) AS pos,
    row_number() OVER (PARTITION BY category_id ORDER BY name NULLS LAST, last_update NULLS LAST) AS k FROM n2_category),
s2_category AS (SELECT * FROM o2_category WHERE pos < coalesce((SELECT min(pos) FROM o2_category WHERE category_id IS NULL OR name IS NULL OR last_update IS NULL OR k > 1), 9223372036854775807)),
e_film AS (SELECT film_id, title, rental_rate FROM film WHERE last_update < TIMESTAMP '2007-01-01 00:00:00'),
o1_film AS (SELECT *, row_number() OVER (ORDER BY film_id NULLS LAST, title NULLS LAST, rental_rate NULLS LAST) AS pos,
    row_number() OVER (PARTITION BY film_id ORDER BY title NULLS LAST, rental_rate NULLS LAST) AS k FROM e_film),
s1_film AS (SELECT * FROM o1_film WHERE pos < coalesce((SELECT min(pos) FROM o1_film WHERE film_id IS NULL OR title IS NULL OR rental_rate IS NULL OR k > 1 OR abs(rental_rate) >= 100), 9223372036854775807)),
n2_film AS (SELECT film_id, title, rental_rate FROM film f
    WHERE NOT EXISTS (SELECT 1 FROM s1_film s WHERE s.film_id = f.film_id)),
o2_film AS (SELECT *, row_number() OVER (ORDER BY film_id NULLS LAST, title NULLS LAST, rental_rate NULLS LAST) AS pos,
    row_number() OVER (PARTITION BY film_id ORDER BY title NULLS LAST, rental_rate NULLS LAST) AS k FROM n2_film),
s2_film AS (SELECT * FROM o2_film WHERE pos < coalesce((SELECT min(pos) FROM o2_film WHERE film_id IS NULL OR title IS NULL OR rental_rate IS NULL OR k > 1 OR abs(rental_rate) >= 100), 9223372036854775807)),
texts1 AS (SELECT DISTINCT substr(address, 1, 50) AS t FROM address
    WHERE last_update < TIMESTAMP '2007-01-01 00:00:00' AND address IS NOT NULL),
texts AS (SELECT DISTINCT substr(address, 1, 50) AS t FROM address WHERE address IS NOT NULL),
x_bounds AS (SELECT min(rental_date) AS lo, max(rental_date) + INTERVAL 1 MONTH AS end_ts FROM rental WHERE last_update < TIMESTAMP '2007-01-01 00:00:00'),
x_steps AS (
  WITH RECURSIVE s(ts) AS (
    SELECT lo FROM x_bounds WHERE lo IS NOT NULL
    UNION ALL
    SELECT ts + INTERVAL 1 MONTH FROM s WHERE ts <= (SELECT end_ts FROM x_bounds))
  SELECT ts FROM s),
x_periods AS (
  SELECT DISTINCT CAST(year(ts) AS INT) AS year, CAST(NULL AS INT) AS month FROM x_steps
    WHERE ts <= (SELECT end_ts FROM x_bounds)
  UNION ALL
  SELECT DISTINCT CAST(year(ts) AS INT), CAST(month(ts) AS INT) FROM x_steps WHERE ts < (SELECT end_ts FROM x_bounds)),
f_bounds AS (SELECT min(rental_date) AS lo, max(rental_date) + INTERVAL 1 MONTH AS end_ts FROM rental),
f_steps AS (
  WITH RECURSIVE s(ts) AS (
    SELECT lo FROM f_bounds WHERE lo IS NOT NULL
    UNION ALL
    SELECT ts + INTERVAL 1 MONTH FROM s WHERE ts <= (SELECT end_ts FROM f_bounds))
  SELECT ts FROM s),
f_periods AS (
  SELECT DISTINCT CAST(year(ts) AS INT) AS year, CAST(NULL AS INT) AS month FROM f_steps
    WHERE ts <= (SELECT end_ts FROM f_bounds)
  UNION ALL
  SELECT DISTINCT CAST(year(ts) AS INT), CAST(month(ts) AS INT) FROM f_steps WHERE ts < (SELECT end_ts FROM f_bounds)),
cal AS (SELECT year, month FROM x_periods UNION SELECT year, month FROM f_periods),
cr AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
pay AS (SELECT DISTINCT ON (payment_id) * FROM payment),
dim_category AS (SELECT category_id FROM s1_category UNION ALL SELECT category_id FROM s2_category),
lines AS (
  SELECT r.rental_date, f.film_id, dc.category_id, r.customer_id, r.staff_id, i.store_id, r.inventory_id
  FROM cr r
  LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
  LEFT JOIN film f ON i.film_id = f.film_id
  LEFT JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON f.film_id = fc.film_id
  LEFT JOIN dim_category dc ON fc.category_id = dc.category_id
  LEFT JOIN pay p ON p.rental_id = r.rental_id
  WHERE r.rental_date IS NOT NULL),
fact_groups AS (
  SELECT DISTINCT c.year, c.month, l.film_id, l.category_id, l.customer_id, l.staff_id, l.store_id, l.inventory_id
  FROM lines l JOIN cal c ON c.year = year(l.rental_date) AND (c.month IS NULL OR c.month = month(l.rental_date))),
fact_count AS (
  SELECT (SELECT count(*) FROM fact_groups) + (SELECT count(*) FROM cal c WHERE NOT EXISTS (
    SELECT 1 FROM fact_groups g WHERE g.year = c.year AND g.month IS NOT DISTINCT FROM c.month)) AS n)
SELECT 'dim_actor' AS table_name, (SELECT count(*) FROM s1_actor) + (SELECT count(*) FROM s2_actor) AS row_count,
  (SELECT count(*) FROM s2_actor) AS new_rows
UNION ALL
SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM s1_customer) + (SELECT count(*) FROM s2_customer) AS row_count,
  (SELECT count(*) FROM s2_customer) AS new_rows
UNION ALL
SELECT 'dim_staff' AS table_name, (SELECT count(*) FROM s1_staff) + (SELECT count(*) FROM s2_staff) AS row_count,
  (SELECT count(*) FROM s2_staff) AS new_rows
UNION ALL
SELECT 'dim_category' AS table_name, (SELECT count(*) FROM s1_category) + (SELECT count(*) FROM s2_category) AS row_count,
  (SELECT count(*) FROM s2_category) AS new_rows
UNION ALL
SELECT 'dim_film' AS table_name, (SELECT count(*) FROM s1_film) + (SELECT count(*) FROM s2_film) AS row_count,
  (SELECT count(*) FROM s2_film) AS new_rows
UNION ALL
SELECT 'dim_address', (SELECT count(*) FROM texts), (SELECT count(*) FROM texts) - (SELECT count(*) FROM texts1)
UNION ALL
SELECT 'dim_time', (SELECT count(*) FROM cal), (SELECT count(*) FROM cal) - (SELECT count(*) FROM x_periods)
UNION ALL
SELECT 'fact_rental', (SELECT n FROM fact_count), (SELECT n FROM fact_count)
