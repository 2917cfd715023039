-- One row per payment_id.
SELECT DISTINCT * FROM payment
