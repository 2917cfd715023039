-- Mean hours out per known category, over current rentals returned not before they were rented.
WITH cr AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
cats AS (
  SELECT DISTINCT fc.film_id, fc.category_id FROM film_category fc
  WHERE fc.category_id IN (SELECT category_id FROM category))
SELECT c.category_id, count(*) AS returns,
  avg(epoch_us(r.return_date - r.rental_date) / 3600000000.0) AS avg_hours
FROM cr r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN cats c ON i.film_id = c.film_id
WHERE r.rental_date IS NOT NULL AND r.return_date IS NOT NULL AND r.return_date >= r.rental_date
GROUP BY c.category_id
