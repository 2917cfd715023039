-- Month rows of the first calendar load in 2006.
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
  SELECT (SELECT count(*) FROM years) + row_number() OVER (ORDER BY year, month), year, month FROM months)
SELECT CAST(time_id AS BIGINT) AS time_id, year, month FROM dim_time WHERE month IS NOT NULL AND year = 2006
