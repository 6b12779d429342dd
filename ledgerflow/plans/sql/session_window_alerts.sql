WITH t AS (SELECT DISTINCT seq, key, ts FROM transfer_log WHERE key IS NOT NULL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 3 SECOND, true)::INT AS first
           FROM t WINDOW w AS (PARTITION BY key ORDER BY ts, seq)),
numbered AS (SELECT *, sum(first) OVER (PARTITION BY key ORDER BY ts, seq) AS n FROM marked)
SELECT key, min(ts) AS session_start, max(ts) + INTERVAL 3 SECOND AS session_end, count(*) AS count
FROM numbered GROUP BY key, n HAVING count(*) >= 2
