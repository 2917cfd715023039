-- Refunds per month of payment date.
WITH pay AS (SELECT DISTINCT ON (payment_id) * FROM payment)
SELECT CAST(year(payment_date) AS INT) AS year, CAST(month(payment_date) AS INT) AS month, count(*) AS refunds,
  CAST(sum(abs(amount)) AS DECIMAL(20,2)) AS refunded
FROM pay WHERE amount < 0 GROUP BY 1, 2
