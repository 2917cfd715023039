-- Per film and calendar month: rentals, and the film's share of its rentals in that month over the chain's share.
WITH cr AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
per AS (
  SELECT f.film_id, CAST(month(r.rental_date) AS INT) AS month, count(*) AS rentals
  FROM cr r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
  WHERE r.rental_date IS NOT NULL GROUP BY 1, 2),
film_totals AS (SELECT film_id, sum(rentals) AS film_rentals FROM per GROUP BY film_id),
chain AS (SELECT month, sum(rentals) AS chain_month FROM per GROUP BY month)
SELECT p.film_id, p.month, p.rentals,
  (CAST(p.rentals AS DOUBLE) / t.film_rentals) / (CAST(c.chain_month AS DOUBLE) / (SELECT sum(rentals) FROM per))
    AS seasonal_index
FROM per p JOIN film_totals t ON p.film_id = t.film_id JOIN chain c ON p.month = c.month
