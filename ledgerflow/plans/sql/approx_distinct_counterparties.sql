-- Records and distinct payers per receiver.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log)
SELECT credit, count(*) AS transfers, count(DISTINCT debtor) AS payers FROM t GROUP BY credit
