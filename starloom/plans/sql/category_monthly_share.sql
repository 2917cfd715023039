-- Per month and known category: dated current rentals of its films and their share of the month's rentals.
WITH cr AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
dated AS (SELECT *, CAST(year(rental_date) AS INT) AS year, CAST(month(rental_date) AS INT) AS month
          FROM cr WHERE rental_date IS NOT NULL),
totals AS (SELECT year, month, count(*) AS month_rentals FROM dated GROUP BY year, month),
cats AS (SELECT DISTINCT film_id, category_id FROM film_category
         WHERE category_id IN (SELECT category_id FROM category)),
per_cat AS (
  SELECT d.year, d.month, c.category_id, count(*) AS rentals
  FROM dated d JOIN inventory i ON d.inventory_id = i.inventory_id JOIN cats c ON i.film_id = c.film_id
  GROUP BY 1, 2, 3)
SELECT p.year, p.month, p.category_id, (SELECT min(name) FROM category k WHERE k.category_id = p.category_id)
  AS category_name, p.rentals, t.month_rentals, CAST(p.rentals AS DOUBLE) / t.month_rentals AS share
FROM per_cat p JOIN totals t ON p.year = t.year AND p.month = t.month
