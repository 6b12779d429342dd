-- Per UTC day: legs, records, net of legs (zero when money is conserved).
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE isfinite(amount)),
l AS (SELECT seq, ts, -CAST(round(amount * 100) AS BIGINT) AS cents FROM t
      UNION ALL SELECT seq, ts, CAST(round(amount * 100) AS BIGINT) FROM t)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS legs, count(DISTINCT seq) AS transfers,
       sum(cents) / 100.0 AS net, sum(cents) = 0 AS ok
FROM l GROUP BY ALL
