-- For each transfer, the earliest transfer back from the receiver to the payer
-- no earlier than it and within a day (by time, then offset).
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE debtor <> credit),
r AS (SELECT a.seq AS first_seq, a.debtor AS payer, a.credit AS receiver, a.ts AS first_ts,
             a.amount AS first_amount,
             (SELECT {'seq': b.seq, 'ts': b.ts, 'amount': b.amount} FROM t b
              WHERE b.debtor = a.credit AND b.credit = a.debtor AND b.ts >= a.ts
              ORDER BY b.ts, b.seq LIMIT 1) AS ret
      FROM t a)
SELECT first_seq, ret.seq AS return_seq, payer, receiver, first_ts, ret.ts AS return_ts,
       first_amount, ret.amount AS return_amount,
       (epoch_us(ret.ts) - epoch_us(first_ts)) // 1000 AS gap_ms
FROM r WHERE ret IS NOT NULL AND ret.ts <= first_ts + INTERVAL 1 DAY
