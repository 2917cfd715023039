-- Every version of an actor's name with its validity, over all rows at once.
WITH named AS (
  SELECT actor_id, last_update, min(substr(first_name, 1, 25)) AS first_name
  FROM actor WHERE first_name IS NOT NULL GROUP BY 1, 2),
marked AS (
  SELECT *, lag(first_name) OVER (PARTITION BY actor_id ORDER BY last_update) AS before FROM named),
starts AS (SELECT * FROM marked WHERE before IS NULL OR before <> first_name)
SELECT actor_id, CAST(row_number() OVER w AS INTEGER) AS version_no, first_name, last_update AS valid_from,
  lead(last_update) OVER w AS valid_to, lead(last_update) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY actor_id ORDER BY last_update)
