-- Two legs per record: the debtor pays, the receiver gets.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log)
SELECT seq, 0 AS leg, debtor AS client, -amount AS amount, ts FROM t
UNION ALL
SELECT seq, 1 AS leg, credit AS client, amount, ts FROM t
