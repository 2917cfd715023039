-- Stored actors (first load of rows written before 2007) whose source row has since changed.
WITH stored AS (
  SELECT actor_id, substr(first_name, 1, 25) AS first_name, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY actor_id ORDER BY first_name, last_update) AS k
    FROM actor WHERE last_update < TIMESTAMP '2007-01-01 00:00:00'
      AND actor_id IS NOT NULL AND first_name IS NOT NULL) t WHERE k = 1),
latest AS (
  SELECT actor_id, substr(first_name, 1, 25) AS first_name, last_update FROM (
    SELECT *, row_number() OVER (PARTITION BY actor_id ORDER BY last_update DESC, first_name NULLS LAST) AS k
    FROM actor) t WHERE k = 1)
SELECT s.actor_id, s.first_name AS stored_first_name, l.first_name AS source_first_name,
  s.last_update AS stored_last_update, l.last_update AS source_last_update
FROM stored s JOIN latest l ON s.actor_id = l.actor_id
WHERE l.first_name IS DISTINCT FROM s.first_name OR l.last_update IS DISTINCT FROM s.last_update
