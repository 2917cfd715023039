-- Folded first address load: one row per group of cut texts equal up to case and trailing blanks,
-- stored under the group's smallest spelling and numbered in code-point order of that spelling.
WITH cut AS (SELECT DISTINCT substr(address, 1, 50) AS t FROM address WHERE address IS NOT NULL),
grouped AS (SELECT min(t) AS spelling FROM cut GROUP BY lower(rtrim(t, ' ')))
SELECT CAST(row_number() OVER (ORDER BY spelling) AS INT) AS address_id, spelling AS address FROM grouped
