-- Per cohort (month of first current rental): customers and those with no rental in the data's last six months.
WITH cr AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
r AS (SELECT customer_id, year(rental_date) * 12 + month(rental_date) - 1 AS m
      FROM cr WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL),
per AS (SELECT customer_id, min(m) AS cohort, max(m) AS last_m FROM r GROUP BY customer_id),
edge AS (SELECT max(m) - 5 AS e FROM r)
SELECT CAST(cohort // 12 AS INT) AS cohort_year, CAST(cohort % 12 + 1 AS INT) AS cohort_month,
  count(*) AS customers, count(*) FILTER (WHERE last_m < (SELECT e FROM edge)) AS churned,
  CAST(count(*) FILTER (WHERE last_m < (SELECT e FROM edge)) AS DOUBLE) / count(*) AS churn_rate
FROM per GROUP BY cohort
