-- dim_category as its first load leaves it: source rows in load order, up to the first bad one.
WITH ordered AS (
  SELECT category_id, name, last_update,
    row_number() OVER (ORDER BY category_id NULLS LAST, name NULLS LAST, last_update NULLS LAST) AS pos,
    row_number() OVER (PARTITION BY category_id ORDER BY name NULLS LAST, last_update NULLS LAST) AS k
  FROM category),
stop AS (SELECT min(pos) AS p FROM ordered
  WHERE category_id IS NULL OR name IS NULL OR last_update IS NULL OR k > 1)
SELECT category_id, substr(name, 1, 25) AS name, last_update FROM ordered
WHERE pos < coalesce((SELECT p FROM stop), 9223372036854775807)
