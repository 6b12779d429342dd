-- Receivers with more than 1% of all records.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log)
SELECT credit, count(*) AS est FROM t GROUP BY credit
HAVING count(*) > 0.01 * (SELECT count(*) FROM t)
