-- A day is settled from 18:00 on.
SELECT DISTINCT date, date + TIME '18:00' <= TIMESTAMP '2026-01-30 18:00:00' AS settled
FROM trading_days WHERE date BETWEEN '2016-01-01' AND '2026-12-31'
