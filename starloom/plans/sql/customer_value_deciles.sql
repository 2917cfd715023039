-- Customers in ten equal groups by total paid.
WITH cr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
paid AS (SELECT rental_id, sum(amount) AS total FROM (SELECT DISTINCT ON (payment_id) * FROM payment) p
         WHERE rental_id IS NOT NULL GROUP BY rental_id),
c AS (SELECT customer_id, count(*) AS rentals, CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)) AS paid
      FROM cr LEFT JOIN paid USING (rental_id) WHERE customer_id IS NOT NULL GROUP BY 1),
g AS (SELECT *, CAST(ntile(10) OVER (ORDER BY paid DESC, customer_id) AS INTEGER) AS decile FROM c)
SELECT decile, count(*) AS customers, CAST(sum(rentals) AS BIGINT) AS rentals, CAST(sum(paid) AS DECIMAL(20,2)) AS paid,
  CAST(sum(rentals) AS DOUBLE) / (SELECT sum(rentals) FROM c) AS rental_share,
  CAST(sum(paid) AS DOUBLE) / nullif(CAST((SELECT sum(paid) FROM c) AS DOUBLE), 0) AS revenue_share
FROM g GROUP BY decile
