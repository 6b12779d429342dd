-- Versions, deletes, distinct cities, first and last time, and liveness per key.
SELECT key, count(*) AS versions, count(*) FILTER (WHERE deleted) AS deletes,
       count(DISTINCT city) AS cities, min(ts) AS first_ts, max(ts) AS last_ts,
       NOT arg_max(deleted, seq) AS current
FROM user_log GROUP BY key
