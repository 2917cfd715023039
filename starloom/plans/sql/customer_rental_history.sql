-- Customer 1's current rentals with the item's film and what was paid for each.
WITH cr AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
pay AS (SELECT DISTINCT ON (payment_id) * FROM payment),
paid AS (SELECT rental_id, count(*) AS payments, sum(amount) AS total FROM pay
         WHERE rental_id IS NOT NULL GROUP BY rental_id)
SELECT r.rental_id, r.rental_date, r.return_date, r.inventory_id, i.film_id,
  CAST(coalesce(p.total, 0) AS DECIMAL(20,2)) AS paid, coalesce(p.payments, 0) AS payments
FROM cr r
LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
LEFT JOIN paid p ON p.rental_id = r.rental_id
WHERE r.customer_id = 1
