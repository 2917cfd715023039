-- Payments with no or an unknown rental id.
WITH pay AS (SELECT DISTINCT ON (payment_id) * FROM payment)
SELECT payment_id, rental_id, customer_id, amount,
  CASE WHEN rental_id IS NULL THEN 'no rental id' ELSE 'unknown rental' END AS reason
FROM pay WHERE rental_id IS NULL OR rental_id NOT IN (SELECT rental_id FROM rental)
