-- The ten customers with the most rental rows and their share of all rows.
SELECT CAST(row_number() OVER (ORDER BY n DESC, customer_id) AS INT) AS rank_no, customer_id, n AS rental_rows,
  n / (SELECT count(*) FROM rental)::DOUBLE AS share
FROM (SELECT customer_id, count(*) AS n FROM rental WHERE customer_id IS NOT NULL GROUP BY 1) t
ORDER BY n DESC, customer_id LIMIT 10
