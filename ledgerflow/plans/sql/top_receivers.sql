-- The 100 receivers with the greatest sum of finite amounts.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log),
a AS (SELECT credit, sum(amount) AS received, count(*) AS transfers FROM t
      WHERE isfinite(amount) GROUP BY credit)
SELECT * FROM (SELECT row_number() OVER (ORDER BY received DESC, credit) AS rank, credit, received, transfers FROM a)
WHERE rank <= 100
