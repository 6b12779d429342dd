-- Distinct transfers joined to the current user of their key.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log),
u AS (SELECT key, city FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM user_log)
  WHERE rn = 1 AND NOT deleted)
SELECT t.seq, t.key, t.amount AS banktransfer_amount, t.debtor AS banktransfer_debtor,
       t.credit AS banktransfer_credit, t.date AS banktransfer_date,
       t.location AS banktransfer_location, u.key AS user_name, u.city AS user_city
FROM t JOIN u ON t.key = u.key
