-- Pairs of transfers sending money back within one hour.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE debtor <> credit)
SELECT a.seq AS first_seq, b.seq AS return_seq, a.amount AS first_amount, b.amount AS return_amount,
       (epoch_us(b.ts) - epoch_us(a.ts)) // 1000 AS gap_ms
FROM t a JOIN t b ON b.debtor = a.credit AND b.credit = a.debtor
 AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 1 HOUR
