-- dim_film as its first load leaves it: films in load order up to the first bad one (NULL, repeat, rate too wide).
WITH ordered AS (
  SELECT film_id, title, rental_rate,
    row_number() OVER (ORDER BY film_id NULLS LAST, title NULLS LAST, rental_rate NULLS LAST) AS pos,
    row_number() OVER (PARTITION BY film_id ORDER BY title NULLS LAST, rental_rate NULLS LAST) AS k
  FROM film),
stop AS (SELECT min(pos) AS p FROM ordered
  WHERE film_id IS NULL OR title IS NULL OR rental_rate IS NULL OR k > 1 OR abs(rental_rate) >= 100)
SELECT film_id, substr(title, 1, 25) AS title, CAST(rental_rate AS DECIMAL(4,2)) AS rental_rate FROM ordered
WHERE pos < coalesce((SELECT p FROM stop), 9223372036854775807)
