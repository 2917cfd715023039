-- The fact's measures over its six non-time keys across all dates, NULL dates included.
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
dim_category AS (SELECT category_id FROM cat_rows
  WHERE pos < coalesce((SELECT p FROM cat_stop), 9223372036854775807))
SELECT f.film_id, dc.category_id, r.customer_id, r.staff_id, i.store_id, r.inventory_id,
  count(*) AS quantity, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(20,2)) AS amount
FROM cr r
LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
LEFT JOIN film f ON i.film_id = f.film_id
LEFT JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON f.film_id = fc.film_id
LEFT JOIN dim_category dc ON fc.category_id = dc.category_id
LEFT JOIN pay p ON p.rental_id = r.rental_id
GROUP BY ALL
