-- Near-threshold transfers with 3+ such transfers of the debtor in the last 24 hours.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE amount >= 9000 AND amount <= 15000),
w AS (SELECT seq, debtor, ts,
             count(*) OVER (PARTITION BY debtor ORDER BY epoch_us(ts) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS count_24h,
             sum(amount) OVER (PARTITION BY debtor ORDER BY epoch_us(ts) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS sum_24h
      FROM t)
SELECT * FROM w WHERE count_24h >= 3
