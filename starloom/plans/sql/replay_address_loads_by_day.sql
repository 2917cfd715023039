-- Address loads replayed day by day: each cut text is keyed by the day it first appears, then by text.
WITH firsts AS (
  SELECT substr(address, 1, 50) AS t, min(CAST(last_update AS DATE)) AS first_day
  FROM address WHERE address IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY first_day NULLS LAST, t) AS INT) AS address_id, t AS address FROM firsts
