-- Alerts per rule and receiving key.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE key IS NOT NULL),
u AS (SELECT key, city FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM user_log)
  WHERE rn = 1 AND NOT deleted),
a AS (SELECT key, 1 AS b, 0 AS w, 0 AS d FROM t WHERE amount > 15000 AND NOT isnan(amount)
      UNION ALL
      SELECT key, 0, 1, 0 FROM t GROUP BY key, epoch_us(ts) // 3000000 HAVING count(*) >= 2
      UNION ALL
      SELECT t.key, 0, 0, 1 FROM t JOIN u ON t.key = u.key WHERE t.location <> u.city)
SELECT key, sum(b) AS big_amount, sum(w) AS burst_windows, sum(d) AS different_location,
       sum(b) + sum(w) + sum(d) AS total
FROM a GROUP BY key
