-- Current rentals whose item or film cannot be resolved, with the reason.
WITH cr AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1)
SELECT r.rental_id, r.inventory_id, i.film_id,
  CASE WHEN r.inventory_id IS NULL THEN 'no item'
       WHEN i.inventory_id IS NULL THEN 'unknown item'
       ELSE 'unknown film' END AS reason
FROM cr r
LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
LEFT JOIN film f ON i.film_id = f.film_id
WHERE r.inventory_id IS NULL OR i.inventory_id IS NULL OR f.film_id IS NULL
