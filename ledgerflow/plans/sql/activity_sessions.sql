-- Sessions of a key's records separated by gaps over 3 seconds, with 2+ records.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE key IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY key ORDER BY ts, seq) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY key ORDER BY ts, seq) > INTERVAL 3 SECOND
                     THEN 1 ELSE 0 END AS new_s FROM t),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY key ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT key, min(ts) AS session_start, max(ts) + INTERVAL 3 SECOND AS session_end, count(*) AS count,
       sum(amount) AS total
FROM s GROUP BY key, sid HAVING count(*) >= 2
