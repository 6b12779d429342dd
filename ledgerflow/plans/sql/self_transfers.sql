-- Records whose payer and receiver are the same text.
SELECT DISTINCT ON (seq) seq, credit, amount, ts FROM transfer_log WHERE debtor = credit
