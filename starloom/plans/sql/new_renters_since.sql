-- Renter rows whose customer_id is not among those created before 2006-01-01.
SELECT r.customer_id, r.first_name, r.last_update
FROM renter r
WHERE r.customer_id NOT IN (
  SELECT customer_id FROM renter WHERE create_date < TIMESTAMP '2006-01-01 00:00:00')
