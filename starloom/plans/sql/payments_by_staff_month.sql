-- Payments and money received per employee and month of payment date.
WITH pay AS (SELECT DISTINCT ON (payment_id) * FROM payment)
SELECT staff_id, CAST(year(payment_date) AS INT) AS year, CAST(month(payment_date) AS INT) AS month,
  count(*) AS payments, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS amount
FROM pay GROUP BY 1, 2, 3
