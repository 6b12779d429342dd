-- Running balance after every leg, per client in (ts, seq, leg) order.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE isfinite(amount)),
l AS (SELECT seq, 0 AS leg, debtor AS client, ts, -CAST(round(amount * 100) AS BIGINT) AS cents FROM t
      UNION ALL SELECT seq, 1, credit, ts, CAST(round(amount * 100) AS BIGINT) FROM t)
SELECT client, seq, leg, ts,
       sum(cents) OVER (PARTITION BY client ORDER BY ts, seq, leg ROWS UNBOUNDED PRECEDING) / 100.0 AS balance
FROM l
