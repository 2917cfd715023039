-- dim_address as its first load leaves it: distinct texts cut to 50 characters, numbered in code-point order.
SELECT CAST(row_number() OVER (ORDER BY t) AS INT) AS address_id, t AS address
FROM (SELECT DISTINCT substr(address, 1, 50) AS t FROM address WHERE address IS NOT NULL) s
