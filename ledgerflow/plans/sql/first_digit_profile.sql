-- Leading-digit counts per receiver with the logarithmic-law share.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE isfinite(amount) AND abs(amount) >= 0.01),
d AS (SELECT credit, CAST(regexp_extract(CAST(abs(amount) AS VARCHAR), '([1-9])', 1) AS INTEGER) AS digit FROM t)
SELECT credit, digit, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY credit) AS share,
       log10(1 + 1 / digit) AS expected
FROM d GROUP BY credit, digit
