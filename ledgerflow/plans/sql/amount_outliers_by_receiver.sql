-- Transfers far above their receiver's median by the MAD score.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE isfinite(amount) AND amount > 0),
c AS (SELECT credit FROM t GROUP BY credit HAVING count(*) >= 20),
m AS (SELECT credit, median(amount) AS median FROM t WHERE credit IN (SELECT credit FROM c) GROUP BY credit),
d AS (SELECT m.credit, median(abs(t.amount - m.median)) AS mad FROM t JOIN m USING (credit) GROUP BY m.credit)
SELECT t.seq, t.credit, t.amount, m.median, (t.amount - m.median) / (1.4826 * d.mad) AS score
FROM t JOIN m USING (credit) JOIN d USING (credit)
WHERE d.mad > 0 AND (t.amount - m.median) / (1.4826 * d.mad) > 5
