-- Rentals and revenue per store and month.
WITH cr AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
pay AS (SELECT DISTINCT ON (payment_id) * FROM payment),
paid AS (SELECT rental_id, count(*) AS payments, coalesce(sum(amount), 0) AS total
         FROM pay WHERE rental_id IS NOT NULL GROUP BY rental_id)
SELECT i.store_id, CAST(year(r.rental_date) AS INT) AS year, CAST(month(r.rental_date) AS INT) AS month,
  count(*) AS rentals, CAST(coalesce(sum(p.total), 0) AS DECIMAL(20,2)) AS revenue
FROM cr r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id LEFT JOIN paid p ON r.rental_id = p.rental_id
WHERE r.rental_date IS NOT NULL GROUP BY 1, 2, 3
