-- Per client and UTC day with legs: the day's net and the closing balance.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE isfinite(amount)),
l AS (SELECT debtor AS client, ts, -CAST(round(amount * 100) AS BIGINT) AS cents FROM t
      UNION ALL SELECT credit, ts, CAST(round(amount * 100) AS BIGINT) FROM t),
d AS (SELECT client, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, sum(cents) AS net FROM l GROUP BY ALL)
SELECT client, day, net / 100.0 AS day_net,
       sum(net) OVER (PARTITION BY client ORDER BY day) / 100.0 AS closing
FROM d
