-- All alerts of the three rules over the whole history.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log),
u AS (SELECT key, city FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM user_log)
  WHERE rn = 1 AND NOT deleted)
SELECT 'big_amount' AS kind, key, CAST(seq AS VARCHAR) AS alert_id, CAST(1 AS BIGINT) AS count
FROM t WHERE amount > 15000 AND NOT isnan(amount)
UNION ALL
SELECT 'burst', key, CAST((epoch_us(ts) // 3000000) * 3000 AS VARCHAR), count(*)
FROM t WHERE key IS NOT NULL GROUP BY key, epoch_us(ts) // 3000000 HAVING count(*) >= 2
UNION ALL
SELECT 'different_location', t.key, CAST(t.seq AS VARCHAR), 1
FROM t JOIN u ON t.key = u.key WHERE t.location <> u.city
