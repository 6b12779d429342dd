-- Latest version per key by seq, deleted keys removed.
SELECT key, city, seq, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM user_log)
WHERE rn = 1 AND NOT deleted
