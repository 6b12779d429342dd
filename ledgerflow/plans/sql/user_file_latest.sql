-- Last accepted line per name in the raw user files.
WITH s AS (SELECT path, line_no, regexp_replace(regexp_replace(line, '\r$', ''), ';+$', '') AS b FROM user_lines),
f AS (SELECT path, line_no, string_split(b, ';') AS f FROM s WHERE b <> ''),
ok AS (SELECT path, line_no, f[1] AS name, f[2] AS city FROM f WHERE len(f) >= 2),
g AS (SELECT name, arg_max(city, {'p': path, 'l': line_no}) AS city, count(*) AS versions,
             max({'p': path, 'l': line_no}) AS last FROM ok GROUP BY name)
SELECT name, city, versions, last.p AS last_path, last.l AS last_line_no FROM g
