-- Every film with the stored category of each of its film_category rows, NULL when not stored.
WITH cat_rows AS (
  SELECT category_id, name, last_update,
    row_number() OVER (ORDER BY category_id NULLS LAST, name NULLS LAST, last_update NULLS LAST) AS pos,
    row_number() OVER (PARTITION BY category_id ORDER BY name NULLS LAST, last_update NULLS LAST) AS k
  FROM category),
cat_stop AS (SELECT min(pos) AS p FROM cat_rows
  WHERE category_id IS NULL OR name IS NULL OR last_update IS NULL OR k > 1),
dim_category AS (SELECT category_id FROM cat_rows
  WHERE pos < coalesce((SELECT p FROM cat_stop), 9223372036854775807))
SELECT f.film_id, dc.category_id
FROM film f
LEFT JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON f.film_id = fc.film_id
LEFT JOIN dim_category dc ON fc.category_id = dc.category_id
