-- Exact interpolated median and 99th percentile of finite amounts per location.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log)
SELECT location, count(*) AS n,
       quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.99) AS p99,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM t WHERE isfinite(amount) GROUP BY location
