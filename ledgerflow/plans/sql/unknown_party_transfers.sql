-- Records whose receiver or payer is not a current user.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log),
u AS (SELECT key FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM user_log)
  WHERE rn = 1 AND NOT deleted)
SELECT seq, credit, debtor, credit IN (SELECT key FROM u) AS credit_known,
       debtor IN (SELECT key FROM u) AS debtor_known,
       key IS NULL OR key <> credit AS key_mismatch
FROM t WHERE credit NOT IN (SELECT key FROM u) OR debtor NOT IN (SELECT key FROM u)
