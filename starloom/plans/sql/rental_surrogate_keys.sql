-- Consecutive keys 1.. for the distinct rental ids in ascending order.
SELECT rental_id, row_number() OVER (ORDER BY rental_id) AS rental_key
FROM (SELECT DISTINCT rental_id FROM rental) r
