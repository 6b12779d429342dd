-- Latest row per key by seq, tombstones kept.
SELECT seq, part, key, ts, name, city, deleted FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM user_log)
WHERE rn = 1
