-- The ten most rented films of each month (ties to the smaller film_id), films present in film only.
WITH cr AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
counts AS (
  SELECT CAST(year(r.rental_date) AS INT) AS year, CAST(month(r.rental_date) AS INT) AS month,
    f.film_id, count(*) AS rentals
  FROM cr r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
  WHERE r.rental_date IS NOT NULL
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY rentals DESC, film_id) AS INT) AS rank_no
  FROM counts)
SELECT k.year, k.month, k.rank_no, k.film_id, f.title, k.rentals
FROM ranked k JOIN film f ON k.film_id = f.film_id
WHERE k.rank_no <= 10
