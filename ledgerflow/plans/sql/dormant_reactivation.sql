-- Receivers paid again after 30 or more idle days.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log),
p AS (SELECT seq, credit, ts, lag(ts) OVER (PARTITION BY credit ORDER BY ts, seq) AS previous_ts FROM t)
SELECT seq, credit, ts, previous_ts, (epoch_us(ts) - epoch_us(previous_ts)) // 86400000000 AS idle_days
FROM p WHERE previous_ts IS NOT NULL AND ts - previous_ts >= INTERVAL 30 DAY
