-- Debtors paying more than 15000 in an epoch-aligned hour.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE isfinite(amount) AND amount > 0)
SELECT debtor, make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS window_start,
       make_timestamp((epoch_us(ts) // 3600000000) * 3600000000 + 3600000000) AS window_end,
       count(*) AS count, sum(amount) AS total
FROM t GROUP BY ALL HAVING sum(amount) > 15000
