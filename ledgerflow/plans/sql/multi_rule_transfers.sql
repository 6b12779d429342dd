-- Large transfers that also alert away from home, with their burst flag.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log),
u AS (SELECT key, city FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM user_log)
  WHERE rn = 1 AND NOT deleted),
w AS (SELECT key, epoch_us(ts) // 3000000 AS b FROM t WHERE key IS NOT NULL
      GROUP BY ALL HAVING count(*) >= 2)
SELECT t.seq, t.key, t.amount, t.location, u.city AS user_city,
       EXISTS (SELECT 1 FROM w WHERE w.key = t.key AND w.b = epoch_us(t.ts) // 3000000) AS in_burst
FROM t JOIN u ON t.key = u.key
WHERE t.amount > 15000 AND NOT isnan(t.amount) AND t.location <> u.city
