-- The 100 payers with the greatest sum of finite amounts.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log),
a AS (SELECT debtor, sum(amount) AS paid, count(*) AS transfers FROM t
      WHERE isfinite(amount) GROUP BY debtor)
SELECT * FROM (SELECT row_number() OVER (ORDER BY paid DESC, debtor) AS rank, debtor, paid, transfers FROM a)
WHERE rank <= 100
