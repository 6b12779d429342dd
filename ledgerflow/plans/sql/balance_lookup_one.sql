-- The balance of one named party.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE isfinite(amount)),
l AS (SELECT debtor AS client, -CAST(round(amount * 100) AS BIGINT) AS cents FROM t
      UNION ALL SELECT credit, CAST(round(amount * 100) AS BIGINT) FROM t)
SELECT client, sum(cents) / 100.0 AS amount FROM l WHERE client = 'Veloria Énergie' GROUP BY client
