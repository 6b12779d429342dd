-- Validity interval of each live user version.
WITH v AS (SELECT *, lead(ts) OVER (PARTITION BY key ORDER BY ts, seq) AS valid_to FROM user_log)
SELECT key, city, seq, ts AS valid_from, valid_to FROM v
WHERE NOT deleted AND (valid_to IS NULL OR valid_to > ts)
