-- Rentals that begin while an earlier rental of the same copy is still out: each rental joined to those before it.
WITH cr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1)
SELECT b.rental_id, b.inventory_id, b.customer_id, b.rental_date, count(*) AS still_out
FROM cr b JOIN cr a ON a.inventory_id = b.inventory_id
  AND (a.rental_date < b.rental_date OR (a.rental_date = b.rental_date AND a.rental_id < b.rental_id))
  AND (a.return_date IS NULL OR (a.return_date > a.rental_date AND a.return_date > b.rental_date))
GROUP BY ALL
