-- One row per offset, columns unchanged.
SELECT DISTINCT ON (seq) seq, part, key, ts, amount, debtor, credit, date, location FROM transfer_log
