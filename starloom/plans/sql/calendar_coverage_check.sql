-- Fact rows per calendar period and whether the only one is the zero row of an empty period.
WITH cr AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
pay AS (SELECT DISTINCT ON (payment_id) * FROM payment),
cat_rows AS (
  SELECT category_id, name, last_update,
    row_number() OVER (ORDER BY category_id NULLS LAST, name NULLS LAST, last_update NULLS LAST) AS pos,
    row_number() OVER (PARTITION BY category_id ORDER BY name NULLS LAST, last_update NULLS LAST) AS k
  FROM category),
cat_stop AS (SELECT min(pos) AS p FROM cat_rows
  WHERE category_id IS NULL OR name IS NULL OR last_update IS NULL OR k > 1),
dim_category AS (SELECT category_id, substr(name, 1, 25) AS name FROM cat_rows
  WHERE pos < coalesce((SELECT p FROM cat_stop), 9223372036854775807)),
bounds AS (SELECT min(rental_date) AS lo, max(rental_date) + INTERVAL 1 MONTH AS end_ts FROM rental),
steps AS (
  WITH RECURSIVE s(ts) AS (
    SELECT lo FROM bounds WHERE lo IS NOT NULL
    UNION ALL
    SELECT ts + INTERVAL 1 MONTH FROM s WHERE ts <= (SELECT end_ts FROM bounds))
  SELECT ts FROM s),
years AS (SELECT DISTINCT CAST(year(ts) AS INT) AS year FROM steps WHERE ts <= (SELECT end_ts FROM bounds)),
months AS (SELECT DISTINCT CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month FROM steps
  WHERE ts < (SELECT end_ts FROM bounds)),
dim_time AS (
  SELECT row_number() OVER (ORDER BY year) AS time_id, year, CAST(NULL AS INT) AS month FROM years
  UNION ALL
  SELECT (SELECT count(*) FROM years) + row_number() OVER (ORDER BY year, month), year, month FROM months),
lines AS (
  SELECT r.rental_date, f.film_id, dc.category_id, r.customer_id, r.staff_id, i.store_id, r.inventory_id, p.amount
  FROM cr r
  LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
  LEFT JOIN film f ON i.film_id = f.film_id
  LEFT JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON f.film_id = fc.film_id
  LEFT JOIN dim_category dc ON fc.category_id = dc.category_id
  LEFT JOIN pay p ON p.rental_id = r.rental_id
  WHERE r.rental_date IS NOT NULL),
rows_at_grains AS (
  SELECT CAST(t.time_id AS INT) AS time_id, l.film_id, l.category_id, l.customer_id, l.staff_id, l.store_id,
    l.inventory_id, CAST(count(*) AS INT) AS quantity, CAST(coalesce(sum(l.amount), 0) AS DECIMAL(10,2)) AS amount
  FROM lines l JOIN dim_time t
    ON t.year = year(l.rental_date) AND (t.month IS NULL OR t.month = month(l.rental_date))
  GROUP BY ALL),
fact_rental AS (
  SELECT * FROM rows_at_grains
  UNION ALL
  SELECT CAST(time_id AS INT), NULL, NULL, NULL, NULL, NULL, NULL, 0, CAST(0 AS DECIMAL(10,2)) FROM dim_time
  WHERE time_id NOT IN (SELECT time_id FROM rows_at_grains)),
per AS (
  SELECT time_id, count(*) AS n,
    bool_and(film_id IS NULL AND category_id IS NULL AND customer_id IS NULL AND staff_id IS NULL
             AND store_id IS NULL AND inventory_id IS NULL AND quantity = 0) AS all_zero
  FROM fact_rental GROUP BY time_id)
SELECT CAST(t.time_id AS BIGINT) AS time_id, t.year, t.month, coalesce(p.n, 0) AS fact_rows,
  coalesce(p.n = 1 AND p.all_zero, false) AS is_empty
FROM dim_time t LEFT JOIN per p ON p.time_id = t.time_id
