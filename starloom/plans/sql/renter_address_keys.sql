-- Each customer's address key: the first address load numbers distinct cut texts in code-point order.
WITH dim_address AS (
  SELECT CAST(row_number() OVER (ORDER BY t) AS INT) AS address_id, t AS address
  FROM (SELECT DISTINCT substr(address, 1, 50) AS t FROM address WHERE address IS NOT NULL) s),
customers AS (SELECT DISTINCT customer_id, address_id FROM renter)
SELECT c.customer_id, d.address_id AS address_key
FROM customers c
LEFT JOIN address a ON c.address_id = a.address_id
LEFT JOIN dim_address d ON substr(a.address, 1, 50) = d.address
