-- Payments (once per payment_id) per month of payment_date: count, total and refunds.
SELECT CAST(year(payment_date) AS INT) AS year, CAST(month(payment_date) AS INT) AS month,
  count(*) AS payments, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS amount,
  count(*) FILTER (WHERE amount < 0) AS refunds
FROM (SELECT DISTINCT ON (payment_id) * FROM payment) p
GROUP BY 1, 2
