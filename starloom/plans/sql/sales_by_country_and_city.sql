-- Rentals, customers and revenue by the customer's city and country, each level counted from the rentals.
WITH cr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST,
      return_date DESC NULLS LAST, rental_date DESC NULLS LAST, inventory_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) AS rn
    FROM rental) t WHERE rn = 1),
paid AS (SELECT rental_id, sum(amount) AS total FROM (SELECT DISTINCT ON (payment_id) * FROM payment) p
         WHERE rental_id IS NOT NULL GROUP BY rental_id),
home AS (SELECT DISTINCT customer_id, address_id FROM renter),
r AS (SELECT cr.rental_id, cr.customer_id, p.total, ci.city_id, ci.city, co.country_id, co.country
      FROM cr LEFT JOIN paid p ON p.rental_id = cr.rental_id
      LEFT JOIN home h ON h.customer_id = cr.customer_id
      LEFT JOIN address a ON a.address_id = h.address_id
      LEFT JOIN city ci ON ci.city_id = a.city_id
      LEFT JOIN country co ON co.country_id = ci.country_id)
SELECT 'city' AS level, country_id, country, city_id, city, count(DISTINCT customer_id) AS customers, count(*) AS rentals,
  CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)) AS revenue FROM r GROUP BY country_id, country, city_id, city
UNION ALL
SELECT 'country', country_id, country, NULL, NULL, count(DISTINCT customer_id), count(*),
  CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)) FROM r GROUP BY country_id, country
UNION ALL
SELECT 'all', NULL, NULL, NULL, NULL, count(DISTINCT customer_id), count(*),
  CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)) FROM r
