-- Share of each store's copies rented at least once in a month of rental_date.
WITH cr AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
owned AS (SELECT store_id, count(*) AS items_owned FROM inventory WHERE store_id IS NOT NULL GROUP BY store_id),
rented AS (
  SELECT i.store_id, CAST(year(r.rental_date) AS INT) AS year, CAST(month(r.rental_date) AS INT) AS month,
    count(DISTINCT r.inventory_id) AS items_rented
  FROM cr r JOIN inventory i ON r.inventory_id = i.inventory_id
  WHERE r.rental_date IS NOT NULL AND i.store_id IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT r.store_id, r.year, r.month, r.items_rented, o.items_owned,
  CAST(r.items_rented AS DOUBLE) / o.items_owned AS utilization
FROM rented r JOIN owned o ON r.store_id = o.store_id
