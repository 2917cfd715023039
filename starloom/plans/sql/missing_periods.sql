-- Periods the full rental table needs that a calendar loaded from rentals dated before 2007 lacks.
WITH bounds AS (SELECT min(rental_date) AS lo, max(rental_date) + INTERVAL 1 MONTH AS end_ts FROM rental),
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
  SELECT (SELECT count(*) FROM years) + row_number() OVER (ORDER BY year, month), year, month FROM months),
s_bounds AS (SELECT min(rental_date) AS lo, max(rental_date) + INTERVAL 1 MONTH AS end_ts FROM rental WHERE rental_date < TIMESTAMP '2007-01-01 00:00:00'),
s_steps AS (
  WITH RECURSIVE s(ts) AS (
    SELECT lo FROM s_bounds WHERE lo IS NOT NULL
    UNION ALL
    SELECT ts + INTERVAL 1 MONTH FROM s WHERE ts <= (SELECT end_ts FROM s_bounds))
  SELECT ts FROM s),
s_years AS (SELECT DISTINCT CAST(year(ts) AS INT) AS year FROM s_steps WHERE ts <= (SELECT end_ts FROM s_bounds)),
s_months AS (SELECT DISTINCT CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month FROM s_steps
  WHERE ts < (SELECT end_ts FROM s_bounds)),
stale AS (
  SELECT row_number() OVER (ORDER BY year) AS time_id, year, CAST(NULL AS INT) AS month FROM s_years
  UNION ALL
  SELECT (SELECT count(*) FROM s_years) + row_number() OVER (ORDER BY year, month), year, month FROM s_months)
SELECT n.year, n.month FROM dim_time n
WHERE NOT EXISTS (SELECT 1 FROM stale s WHERE s.year = n.year AND s.month IS NOT DISTINCT FROM n.month)
