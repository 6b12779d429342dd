-- Each transfer with the user version in force at its time (ts, then seq).
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE key IS NOT NULL),
v AS (SELECT t.seq, t.key, t.amount, t.location, u.city AS user_city, u.seq AS version_seq,
             u.deleted,
             row_number() OVER (PARTITION BY t.seq ORDER BY u.ts DESC, u.seq DESC) AS rn
      FROM t JOIN user_log u ON u.key = t.key AND u.ts <= t.ts)
SELECT seq, key, amount, location, user_city, version_seq FROM v WHERE rn = 1 AND NOT deleted
