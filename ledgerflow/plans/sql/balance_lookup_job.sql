-- Each request with the exact-name balance, null when unknown.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE isfinite(amount)),
l AS (SELECT debtor AS client, -CAST(round(amount * 100) AS BIGINT) AS cents FROM t
      UNION ALL SELECT credit, CAST(round(amount * 100) AS BIGINT) FROM t),
b AS (SELECT client, sum(cents) / 100.0 AS balance FROM l GROUP BY client)
SELECT r.request_id, r.client, b.balance FROM balance_requests r LEFT JOIN b ON r.client = b.client
