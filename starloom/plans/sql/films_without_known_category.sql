-- Films with no film_category row, or whose listed categories are all absent from category.
WITH listed AS (
  SELECT fc.film_id, count(DISTINCT fc.category_id) AS n,
    count(DISTINCT fc.category_id) FILTER (WHERE fc.category_id IN (SELECT category_id FROM category)) AS known
  FROM film_category fc GROUP BY fc.film_id)
SELECT f.film_id, f.title, CAST(coalesce(l.n, 0) AS INT) AS listed,
  CASE WHEN l.film_id IS NULL THEN 'none' ELSE 'unknown only' END AS reason
FROM film f LEFT JOIN listed l ON f.film_id = l.film_id
WHERE l.film_id IS NULL OR l.known = 0
