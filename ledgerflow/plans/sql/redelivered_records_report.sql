-- Offsets delivered more than once.
SELECT seq, count(*) AS copies, any_value(credit) AS credit, any_value(amount) AS amount
FROM transfer_log GROUP BY seq HAVING count(*) >= 2
