-- Times in which all copies of a film in a store are rented out: copies held in each gap between two changes, full gaps joined.
WITH cr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
held AS (
  SELECT inventory_id, rental_date AS s, least(return_date, lead(rental_date) OVER (PARTITION BY inventory_id ORDER BY rental_date, rental_id),
    (SELECT max(rental_date) FROM cr)) AS e
  FROM cr WHERE rental_date IS NOT NULL AND inventory_id IS NOT NULL),
h AS (SELECT store_id, film_id, s, e FROM held JOIN inventory USING (inventory_id) WHERE e > s AND store_id IS NOT NULL),
moments AS (SELECT store_id, film_id, s AS t FROM h UNION SELECT store_id, film_id, e FROM h),
gaps AS (SELECT *, lead(t) OVER (PARTITION BY store_id, film_id ORDER BY t) AS u FROM moments),
owned AS (SELECT store_id, film_id, count(*) AS copies FROM inventory WHERE store_id IS NOT NULL GROUP BY ALL),
out AS (
  SELECT g.store_id, g.film_id, o.copies, t, u FROM gaps g JOIN owned o USING (store_id, film_id)
  JOIN h ON h.store_id = g.store_id AND h.film_id = g.film_id AND h.s <= g.t AND h.e >= g.u
  WHERE u IS NOT NULL GROUP BY ALL HAVING count(*) = o.copies),
marked AS (SELECT *, (lag(u) OVER (PARTITION BY store_id, film_id ORDER BY t) IS DISTINCT FROM t)::INT AS begins FROM out),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY store_id, film_id ORDER BY t) AS n FROM marked),
each AS (SELECT store_id, film_id, copies, n, (epoch_us(max(u)) - epoch_us(min(t))) / 3600e6 AS hours FROM numbered GROUP BY ALL)
SELECT store_id, film_id, copies, count(*) AS stockouts, sum(hours) AS hours_out, max(hours) AS longest_hours FROM each GROUP BY ALL
