-- Balances of current users summed per home city.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE isfinite(amount)),
l AS (SELECT debtor AS client, -CAST(round(amount * 100) AS BIGINT) AS cents FROM t
      UNION ALL SELECT credit, CAST(round(amount * 100) AS BIGINT) FROM t),
b AS (SELECT client, sum(cents) AS cents FROM l GROUP BY client),
u AS (SELECT key, city FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM user_log)
  WHERE rn = 1 AND NOT deleted)
SELECT u.city, count(*) AS users, sum(b.cents) / 100.0 AS total,
       count(*) FILTER (WHERE b.cents < 0) AS negative_users
FROM b JOIN u ON b.client = u.key GROUP BY u.city
