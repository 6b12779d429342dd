-- The ten greatest balances after the whole log.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE isfinite(amount)),
l AS (SELECT debtor AS client, -CAST(round(amount * 100) AS BIGINT) AS cents FROM t
      UNION ALL SELECT credit, CAST(round(amount * 100) AS BIGINT) FROM t),
b AS (SELECT client, sum(cents) / 100.0 AS amount FROM l GROUP BY client)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY amount DESC, client) AS INTEGER) AS rank, client, amount FROM b)
WHERE rank <= 10
