-- Rentals of each month known by the end of the month that lies 0, 1, 2 ... months later: counted anew for each delay.
WITH cr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
k AS (
  SELECT date_trunc('month', cr.rental_date)::DATE AS m, f.known FROM cr
  JOIN (SELECT rental_id, min(last_update) AS known FROM rental GROUP BY rental_id) f USING (rental_id) WHERE cr.rental_date IS NOT NULL),
ends AS (SELECT m, greatest(0, max(date_diff('month', m, known::DATE))) AS last FROM k GROUP BY m),
d AS (SELECT m, unnest(range(last::BIGINT + 1)) AS delay FROM ends)
SELECT year(d.m)::INT AS year, month(d.m)::INT AS month, delay::INT AS delay_months,
  count(*) FILTER (k.known < d.m + to_months(delay::INT + 1)) AS rentals_known,
  count(*) FILTER (k.known < d.m + to_months(delay::INT + 1)) / count(*) AS share_known
FROM d JOIN k ON k.m = d.m GROUP BY d.m, delay
