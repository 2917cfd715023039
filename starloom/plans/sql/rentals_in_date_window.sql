-- Rental rows, as stored, dated in [2007-12-01, 2008-01-01).
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
FROM rental
WHERE rental_date >= TIMESTAMP '2007-12-01 00:00:00' AND rental_date < TIMESTAMP '2008-01-01 00:00:00'
