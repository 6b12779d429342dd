-- One row per offset with its UTC day.
SELECT DISTINCT ON (seq) seq, part, key, ts, amount, debtor, credit, date, location,
       CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
FROM transfer_log
