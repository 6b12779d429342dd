-- Records more than 24 hours behind the greatest ts of earlier offsets.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log),
h AS (SELECT seq, key, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts FROM t)
SELECT seq, key, ts, high_ts, (epoch_us(high_ts) - epoch_us(ts)) // 1000 AS lateness_ms
FROM h WHERE ts < high_ts - INTERVAL 24 HOUR
