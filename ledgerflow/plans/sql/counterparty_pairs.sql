-- Records and finite volume per ordered (payer, receiver) pair.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log)
SELECT debtor, credit, count(*) AS transfers,
       coalesce(sum(amount) FILTER (WHERE isfinite(amount)), 0.0) AS volume,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM t GROUP BY debtor, credit
