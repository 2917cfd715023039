-- One row per customer_id having a row without NULL id, first_name or last_update; first_name cut to 25.
SELECT DISTINCT customer_id, substr(first_name, 1, 25) AS first_name, last_update
FROM renter WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_update IS NOT NULL
