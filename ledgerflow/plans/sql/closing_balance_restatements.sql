WITH t AS (SELECT DISTINCT seq, ts, debtor, credit, amount FROM transfer_log),
legs AS (SELECT seq, CAST(ts AS DATE) AS day, client, cents
         FROM (SELECT seq, ts, debtor AS client, -CAST(round(CAST(amount AS DECIMAL(38, 12)), 2) * 100 AS BIGINT) AS cents
               FROM t WHERE isfinite(amount)
               UNION ALL
               SELECT seq, ts, credit, CAST(round(CAST(amount AS DECIMAL(38, 12)), 2) * 100 AS BIGINT)
               FROM t WHERE isfinite(amount))),
days AS (SELECT DISTINCT client, day FROM legs),
closes AS (SELECT d.day, min(t.seq) AS closed_by
           FROM (SELECT DISTINCT day FROM legs) d JOIN t ON t.ts >= d.day + INTERVAL 2 DAY GROUP BY d.day)
SELECT client, day, coalesce(sum(cents) FILTER (WHERE seq < closed_by), 0) / 100.0::DOUBLE AS published,
       sum(cents) / 100.0::DOUBLE AS restated, count(*) FILTER (WHERE seq >= closed_by) AS late_legs
FROM days JOIN closes USING (day) JOIN (SELECT client, day AS leg_day, seq, cents FROM legs) USING (client)
WHERE leg_day <= day GROUP BY client, day
HAVING coalesce(sum(cents) FILTER (WHERE seq < closed_by), 0) <> sum(cents)
