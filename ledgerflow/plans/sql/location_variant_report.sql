-- Stored locations sharing a normal form with another spelling.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log),
p AS (SELECT location, lower(trim(nfc_normalize(location), ' 	
')) AS normal, count(*) AS transfers FROM t GROUP BY location)
SELECT normal, location, transfers FROM p
WHERE normal IN (SELECT normal FROM p GROUP BY normal HAVING count(*) > 1)
