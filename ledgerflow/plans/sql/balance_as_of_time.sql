-- Balances counting only records up to 2024-02-15 00:00 UTC.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE isfinite(amount)),
l AS (SELECT debtor AS client, ts, -CAST(round(amount * 100) AS BIGINT) AS cents FROM t
      UNION ALL SELECT credit, ts, CAST(round(amount * 100) AS BIGINT) FROM t)
SELECT client, sum(cents) / 100.0 AS amount FROM l
WHERE ts <= TIMESTAMPTZ '2024-02-15 00:00:00+00' GROUP BY client
