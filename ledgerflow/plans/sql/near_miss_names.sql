-- Receivers matching no user key exactly but one after normalisation.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log),
k AS (SELECT DISTINCT key FROM user_log WHERE key IS NOT NULL),
nk AS (SELECT lower(trim(nfc_normalize(key), ' 	
')) AS n, min(key) AS matched_key, count(*) AS candidates FROM k GROUP BY 1),
c AS (SELECT credit, count(*) AS transfers FROM t GROUP BY credit)
SELECT c.credit, nk.matched_key, nk.candidates, c.transfers
FROM c JOIN nk ON lower(trim(nfc_normalize(c.credit), ' 	
')) = nk.n
WHERE c.credit NOT IN (SELECT key FROM k)
