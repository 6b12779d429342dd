-- Share of transfers away from the city in force, per key.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE key IS NOT NULL),
v AS (SELECT t.seq, t.key, t.location, u.city AS user_city, u.deleted,
             row_number() OVER (PARTITION BY t.seq ORDER BY u.ts DESC, u.seq DESC) AS rn
      FROM t JOIN user_log u ON u.key = t.key AND u.ts <= t.ts)
SELECT key, count(*) AS transfers, count(*) FILTER (WHERE location <> user_city) AS away,
       count(*) FILTER (WHERE location <> user_city) / count(*) AS rate
FROM v WHERE rn = 1 AND NOT deleted GROUP BY key
