WITH t AS (SELECT DISTINCT seq, ts, debtor, credit, amount FROM instant_log
           WHERE isfinite(amount) AND amount > 0)
SELECT a.seq AS first_seq, b.seq AS second_seq, c.seq AS third_seq, a.debtor AS payer,
       b.debtor AS second_party, c.debtor AS third_party, a.amount AS first_amount,
       c.amount AS returned_amount, (epoch_us(c.ts) - epoch_us(a.ts)) // 1000 AS gap_ms
FROM t a JOIN t b ON b.debtor = a.credit AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 1 DAY
JOIN t c ON c.debtor = b.credit AND c.credit = a.debtor AND c.ts > b.ts AND c.ts <= a.ts + INTERVAL 1 DAY
WHERE a.debtor <> b.debtor AND b.debtor <> c.debtor AND c.debtor <> a.debtor
