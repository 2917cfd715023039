-- Every rental row as stored.
SELECT * FROM rental
