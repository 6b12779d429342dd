-- Transfers away from the city of the user version in force at their time.
WITH t AS (SELECT DISTINCT ON (seq) * FROM transfer_log WHERE key IS NOT NULL),
v AS (SELECT t.*, u.name AS user_name, u.city AS user_city, u.deleted,
             row_number() OVER (PARTITION BY t.seq ORDER BY u.ts DESC, u.seq DESC) AS rn
      FROM t JOIN user_log u ON u.key = t.key AND u.ts <= t.ts)
SELECT seq, key, amount AS banktransfer_amount, debtor AS banktransfer_debtor,
       credit AS banktransfer_credit, date AS banktransfer_date,
       location AS banktransfer_location, user_name, user_city
FROM v WHERE rn = 1 AND NOT deleted AND location <> user_city
