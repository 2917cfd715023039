-- Calendar periods of the first calendar load in which no current rental falls.
WITH cr AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
bounds AS (SELECT min(rental_date) AS lo, max(rental_date) + INTERVAL 1 MONTH AS end_ts FROM rental),
steps AS (
  WITH RECURSIVE s(ts) AS (
    SELECT lo FROM bounds WHERE lo IS NOT NULL
    UNION ALL
    SELECT ts + INTERVAL 1 MONTH FROM s WHERE ts <= (SELECT end_ts FROM bounds))
  SELECT ts FROM s),
years AS (SELECT DISTINCT CAST(year(ts) AS INT) AS year FROM steps WHERE ts <= (SELECT end_ts FROM bounds)),
months AS (SELECT DISTINCT CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month FROM steps
  WHERE ts < (SELECT end_ts FROM bounds)),
dim_time AS (
  SELECT row_number() OVER (ORDER BY year) AS time_id, year, CAST(NULL AS INT) AS month FROM years
  UNION ALL
  SELECT (SELECT count(*) FROM years) + row_number() OVER (ORDER BY year, month), year, month FROM months)
SELECT CAST(t.time_id AS BIGINT) AS time_id, t.year, t.month
FROM dim_time t
WHERE NOT EXISTS (
  SELECT 1 FROM cr r WHERE r.rental_date IS NOT NULL AND year(r.rental_date) = t.year
    AND (t.month IS NULL OR month(r.rental_date) = t.month))
