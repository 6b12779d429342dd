-- Accepted user lines as changelog rows; values kept byte for byte.
WITH s AS (SELECT line_id, regexp_replace(regexp_replace(line, '\r$', ''), ';+$', '') AS b FROM user_lines),
f AS (SELECT line_id, string_split(b, ';') AS f FROM s WHERE b <> '')
SELECT line_id, f[1] AS key, f[1] AS name, f[2] AS city, false AS deleted FROM f WHERE len(f) >= 2
