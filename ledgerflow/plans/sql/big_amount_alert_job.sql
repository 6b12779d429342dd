-- Transfers strictly above 15000 (NaN excluded), one row per record.
SELECT DISTINCT ON (seq) seq, key, amount, debtor, credit, date, location
FROM transfer_log
WHERE amount > 15000 AND NOT isnan(amount)
