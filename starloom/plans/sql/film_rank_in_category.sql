-- Films ranked by all-time current rentals within each known category; ties share a rank.
WITH cr AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
per_film AS (
  SELECT i.film_id, count(*) AS rentals
  FROM cr r JOIN inventory i ON r.inventory_id = i.inventory_id
  WHERE i.film_id IS NOT NULL GROUP BY i.film_id),
cats AS (
  SELECT DISTINCT fc.film_id, fc.category_id FROM film_category fc
  WHERE fc.category_id IN (SELECT category_id FROM category))
SELECT c.category_id, p.film_id, p.rentals,
  CAST(1 + (SELECT count(*) FROM per_film p2 JOIN cats c2 ON p2.film_id = c2.film_id
            WHERE c2.category_id = c.category_id AND p2.rentals > p.rentals) AS INT) AS rank_no
FROM per_film p JOIN cats c ON p.film_id = c.film_id
