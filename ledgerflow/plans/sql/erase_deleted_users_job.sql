WITH gone AS (SELECT key AS name FROM user_log GROUP BY key HAVING arg_max(deleted, seq)),
t AS (SELECT DISTINCT * FROM transfer_log)
SELECT seq, part, CASE WHEN key IN (FROM gone) THEN sha256('secret' || key) ELSE key END AS key, ts, amount,
       CASE WHEN debtor IN (FROM gone) THEN sha256('secret' || debtor) ELSE debtor END AS debtor,
       CASE WHEN credit IN (FROM gone) THEN sha256('secret' || credit) ELSE credit END AS credit, date, location
FROM t
