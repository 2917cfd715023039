-- Films, copies, rentals and revenue per film language, each counted on its own.
WITH cr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
pay AS (SELECT DISTINCT ON (payment_id) * FROM payment),
ids AS (SELECT language_id FROM language UNION SELECT language_id FROM film),
films AS (SELECT language_id, count(*) AS n FROM film GROUP BY 1),
copies AS (SELECT language_id, count(*) AS n FROM film JOIN inventory USING (film_id) GROUP BY 1),
rentals AS (SELECT language_id, count(*) AS n FROM film JOIN inventory USING (film_id) JOIN cr USING (inventory_id) GROUP BY 1),
revenue AS (SELECT language_id, sum(amount) AS n FROM film JOIN inventory USING (film_id) JOIN cr USING (inventory_id)
            JOIN pay ON pay.rental_id = cr.rental_id GROUP BY 1)
SELECT ids.language_id, l.name, coalesce(f.n, 0) AS films, coalesce(c.n, 0) AS copies, coalesce(r.n, 0) AS rentals,
  CAST(coalesce(v.n, 0) AS DECIMAL(20,2)) AS revenue, CAST(coalesce(r.n, 0) AS DOUBLE) / c.n AS rentals_per_copy
FROM ids LEFT JOIN language l USING (language_id) LEFT JOIN films f USING (language_id) LEFT JOIN copies c USING (language_id)
LEFT JOIN rentals r USING (language_id) LEFT JOIN revenue v USING (language_id)
