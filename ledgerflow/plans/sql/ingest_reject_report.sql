-- Rejected lines of the raw files per kind, file and reason.
WITH u AS (SELECT 'user' AS kind, path, line_no, regexp_replace(line, '\r$', '') AS b FROM user_lines),
tr AS (SELECT 'transfer' AS kind, path, line_no, regexp_replace(line, '\r$', '') AS b FROM transfer_lines),
a AS (SELECT *, CASE WHEN regexp_replace(b, ';+$', '') = '' THEN 0
                     ELSE len(string_split(regexp_replace(b, ';+$', ''), ';')) END AS nf,
             string_split(b, ';') AS f FROM (SELECT * FROM u UNION ALL SELECT * FROM tr)),
r AS (SELECT kind, path, line_no,
        CASE WHEN b = '' THEN 'empty'
             WHEN nf < CASE kind WHEN 'user' THEN 2 ELSE 4 END THEN 'too_few_fields'
             WHEN kind = 'transfer' AND NOT (
                  regexp_matches(regexp_replace(f[3], '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                  AND isfinite(TRY_CAST(regexp_replace(f[3], '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE)))
               THEN 'bad_amount' END AS reason
      FROM a)
SELECT kind, path, reason, count(*) AS rejected, min(line_no) AS first_line_no
FROM r WHERE reason IS NOT NULL GROUP BY ALL
