-- Payments repeating the same payer, receiver and amount within ten minutes.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE NOT isnan(amount)),
p AS (SELECT seq, ts, lag(seq) OVER w AS original_seq, lag(ts) OVER w AS prev_ts FROM t
      WINDOW w AS (PARTITION BY debtor, credit, amount ORDER BY ts, seq))
SELECT seq, original_seq, (epoch_us(ts) - epoch_us(prev_ts)) // 1000 AS gap_ms
FROM p WHERE original_seq IS NOT NULL AND ts <= prev_ts + INTERVAL 10 MINUTE
