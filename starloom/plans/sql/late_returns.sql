-- Returns later than the film's allowed days, with days late rounded up.
WITH cr AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
pay AS (SELECT DISTINCT ON (payment_id) * FROM payment),
paid AS (SELECT rental_id, count(*) AS payments, coalesce(sum(amount), 0) AS total
         FROM pay WHERE rental_id IS NOT NULL GROUP BY rental_id)
SELECT r.rental_id, r.customer_id, i.film_id,
  CAST(ceil(epoch_us(r.return_date - (r.rental_date + to_days(f.rental_duration))) / 86400000000.0) AS INT) AS days_late
FROM cr r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
WHERE r.rental_date IS NOT NULL AND r.return_date IS NOT NULL
  AND r.return_date > r.rental_date + to_days(f.rental_duration)
