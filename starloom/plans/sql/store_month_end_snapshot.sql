-- Copies rented, brought back and still out per store and month, each counted from the rentals themselves.
WITH cr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
r AS (SELECT i.store_id, date_trunc('month', cr.rental_date) AS taken,
        date_trunc('month', CASE WHEN return_date < rental_date THEN rental_date ELSE return_date END) AS brought
      FROM cr LEFT JOIN inventory i ON i.inventory_id = cr.inventory_id WHERE rental_date IS NOT NULL),
months AS (SELECT unnest(generate_series(min(taken), max(taken), INTERVAL 1 MONTH)) AS m FROM r),
stores AS (SELECT DISTINCT store_id FROM r)
SELECT s.store_id, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
  count(*) FILTER (WHERE taken = m) AS rented, count(*) FILTER (WHERE brought = m) AS returned,
  count(*) FILTER (WHERE taken <= m AND (brought IS NULL OR brought > m)) AS still_out
FROM stores s CROSS JOIN months JOIN r ON r.store_id IS NOT DISTINCT FROM s.store_id
GROUP BY 1, 2, 3
