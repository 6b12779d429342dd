-- Records, finite volume and largest finite amount per location and UTC hour.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log)
SELECT location, make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS hour,
       count(*) AS transfers,
       coalesce(sum(amount) FILTER (WHERE isfinite(amount)), 0.0) AS volume,
       max(amount) FILTER (WHERE isfinite(amount)) AS max_amount
FROM t GROUP BY ALL
