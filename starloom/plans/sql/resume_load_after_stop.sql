-- dim_actor after restarting its load until it completes: per actor_id its first row without a NULL value.
SELECT actor_id, substr(first_name, 1, 25) AS first_name, last_update FROM (
  SELECT *, row_number() OVER (PARTITION BY actor_id ORDER BY first_name, last_update) AS k
  FROM actor WHERE actor_id IS NOT NULL AND first_name IS NOT NULL AND last_update IS NOT NULL) t
WHERE k = 1
