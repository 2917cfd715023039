-- dim_actor as its first load leaves it: source rows in load order, up to the first bad one.
WITH ordered AS (
  SELECT actor_id, first_name, last_update,
    row_number() OVER (ORDER BY actor_id NULLS LAST, first_name NULLS LAST, last_update NULLS LAST) AS pos,
    row_number() OVER (PARTITION BY actor_id ORDER BY first_name NULLS LAST, last_update NULLS LAST) AS k
  FROM actor),
stop AS (SELECT min(pos) AS p FROM ordered
  WHERE actor_id IS NULL OR first_name IS NULL OR last_update IS NULL OR k > 1)
SELECT actor_id, substr(first_name, 1, 25) AS first_name, last_update FROM ordered
WHERE pos < coalesce((SELECT p FROM stop), 9223372036854775807)
