-- Finite volume by location and UTC day with all subtotals.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log)
SELECT location, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(grouping(location, CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS level,
       count(*) AS transfers, sum(amount) AS volume
FROM t WHERE isfinite(amount)
GROUP BY CUBE (location, CAST(ts AT TIME ZONE 'UTC' AS DATE))
