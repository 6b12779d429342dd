WITH t AS (SELECT DISTINCT seq, ts, debtor, credit, CAST(round(CAST(amount AS DECIMAL(38, 15)), 2) * 100 AS BIGINT) AS cents
           FROM instant_log WHERE isfinite(amount) AND debtor <> credit),
legs AS (SELECT seq, ts, credit AS client, cents AS got, 0 AS paid FROM t WHERE cents > 0
         UNION ALL SELECT seq, ts, debtor, 0, cents FROM t WHERE cents > 0),
sums AS (SELECT *, sum(got) OVER w AS all_got, sum(paid) OVER w AS all_paid FROM legs
         WINDOW w AS (PARTITION BY client ORDER BY ts, seq)),
lack AS (SELECT *, greatest(0, max(all_paid - all_got) OVER (PARTITION BY client ORDER BY ts, seq)) AS lacking FROM sums),
spent AS (SELECT *, all_paid - lacking AS upto,
                 all_paid - paid - coalesce(lag(lacking) OVER (PARTITION BY client ORDER BY ts, seq), 0) AS since FROM lack)
SELECT p.seq, r.seq AS source_seq, p.client,
       CAST(least(p.upto, r.all_got) - greatest(p.since, r.all_got - r.got) AS DOUBLE) / 100 AS amount,
       (epoch_us(p.ts) - epoch_us(r.ts)) // 1000 AS held_ms
FROM spent p JOIN sums r ON p.client = r.client AND p.paid > 0 AND r.got > 0
 AND least(p.upto, r.all_got) > greatest(p.since, r.all_got - r.got)
