-- Windows of 3 seconds holding at least 2 records of one key.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log)
SELECT key,
       make_timestamp((epoch_us(ts) // 3000000) * 3000000) AS window_start,
       make_timestamp((epoch_us(ts) // 3000000) * 3000000 + 3000000) AS window_end,
       count(*) AS count
FROM t WHERE key IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
