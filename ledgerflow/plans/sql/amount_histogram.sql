-- Records per power-of-ten amount band.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log),
b AS (SELECT amount, CASE WHEN isnan(amount) THEN 'nan'
                          WHEN isinf(amount) THEN 'infinite'
                          WHEN amount < 0 THEN 'negative'
                          WHEN amount = 0 THEN 'zero'
                          WHEN amount < 1 THEN 'lt1'
                          ELSE CAST(length(CAST(CAST(floor(amount) AS HUGEINT) AS VARCHAR)) - 1 AS VARCHAR) END AS band
      FROM t)
SELECT band, count(*) AS transfers,
       CASE WHEN band IN ('nan', 'infinite') THEN NULL ELSE sum(amount) END AS volume
FROM b GROUP BY band
