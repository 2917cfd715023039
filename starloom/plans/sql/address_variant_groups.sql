-- Address texts spelled several ways that differ only in case or trailing blanks.
SELECT lower(rtrim(address)) AS folded, count(DISTINCT address) AS spellings, count(*) AS records
FROM address WHERE address IS NOT NULL GROUP BY 1 HAVING count(DISTINCT address) >= 2
