-- Away-from-home alerts ignoring case, outer blanks and accent encoding.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log),
u AS (SELECT key, city FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM user_log)
  WHERE rn = 1 AND NOT deleted)
SELECT t.seq, t.key, t.location, u.city AS user_city
FROM t JOIN u ON t.key = u.key
WHERE lower(trim(nfc_normalize(t.location), ' 	
')) <> lower(trim(nfc_normalize(u.city), ' 	
'))
