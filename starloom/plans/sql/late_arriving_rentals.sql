-- Distinct rental rows whose last_update is more than 30 days after the later of their dates.
WITH d AS (SELECT DISTINCT * FROM rental),
t AS (SELECT *, CASE WHEN rental_date IS NULL THEN return_date WHEN return_date IS NULL THEN rental_date
                     ELSE greatest(rental_date, return_date) END AS happened FROM d)
SELECT rental_id, rental_date, return_date, last_update,
  CAST(floor(epoch_us(last_update - happened) / 86400000000.0) AS INT) AS lag_days
FROM t
WHERE happened IS NOT NULL AND epoch_us(last_update - happened) > 30 * 86400000000
