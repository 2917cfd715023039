-- Customers by month of first current rental, and how many of them rent in each later month.
WITH cr AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
active AS (
  SELECT DISTINCT customer_id, year(rental_date) * 12 + month(rental_date) - 1 AS m
  FROM cr WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL),
firsts AS (SELECT customer_id, min(m) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT CAST(f.cohort // 12 AS INT) AS cohort_year, CAST(f.cohort % 12 + 1 AS INT) AS cohort_month,
  CAST(a.m - f.cohort AS INT) AS month_offset, count(*) AS customers, s.cohort_size
FROM active a JOIN firsts f ON a.customer_id = f.customer_id JOIN sizes s ON f.cohort = s.cohort
GROUP BY f.cohort, a.m, s.cohort_size
