-- 3-second windows starting at every whole second, with 2+ records of a key.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE key IS NOT NULL),
w AS (SELECT key, (epoch_us(ts) // 1000000 - k) * 1000000 AS s
      FROM t, range(0, 3) r(k))
SELECT key, make_timestamp(s) AS window_start, make_timestamp(s + 3000000) AS window_end,
       count(*) AS count
FROM w GROUP BY key, s HAVING count(*) >= 2
