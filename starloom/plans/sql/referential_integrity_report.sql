-- NULL and dangling references for every link between the source tables.
SELECT 'rental.inventory_id>inventory.inventory_id' AS link, count(*) AS ref_rows, count(*) FILTER (WHERE inventory_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM inventory WHERE inventory_id IS NOT NULL)) AS missing_refs
FROM rental
UNION ALL
SELECT 'inventory.film_id>film.film_id' AS link, count(*) AS ref_rows, count(*) FILTER (WHERE film_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)) AS missing_refs
FROM inventory
UNION ALL
SELECT 'film_category.film_id>film.film_id' AS link, count(*) AS ref_rows, count(*) FILTER (WHERE film_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)) AS missing_refs
FROM film_category
UNION ALL
SELECT 'film_category.category_id>category.category_id' AS link, count(*) AS ref_rows, count(*) FILTER (WHERE category_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category WHERE category_id IS NOT NULL)) AS missing_refs
FROM film_category
UNION ALL
SELECT 'rental.customer_id>renter.customer_id' AS link, count(*) AS ref_rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL)) AS missing_refs
FROM rental
UNION ALL
SELECT 'payment.customer_id>renter.customer_id' AS link, count(*) AS ref_rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL)) AS missing_refs
FROM payment
UNION ALL
SELECT 'rental.staff_id>staff.staff_id' AS link, count(*) AS ref_rows, count(*) FILTER (WHERE staff_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)) AS missing_refs
FROM rental
UNION ALL
SELECT 'payment.staff_id>staff.staff_id' AS link, count(*) AS ref_rows, count(*) FILTER (WHERE staff_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)) AS missing_refs
FROM payment
UNION ALL
SELECT 'payment.rental_id>rental.rental_id' AS link, count(*) AS ref_rows, count(*) FILTER (WHERE rental_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rental WHERE rental_id IS NOT NULL)) AS missing_refs
FROM payment
UNION ALL
SELECT 'renter.address_id>address.address_id' AS link, count(*) AS ref_rows, count(*) FILTER (WHERE address_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL)) AS missing_refs
FROM renter
UNION ALL
SELECT 'staff.address_id>address.address_id' AS link, count(*) AS ref_rows, count(*) FILTER (WHERE address_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL)) AS missing_refs
FROM staff
