-- Each payment once.
SELECT DISTINCT * FROM payment
