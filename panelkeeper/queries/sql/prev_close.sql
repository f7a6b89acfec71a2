-- Each bar joined to its symbol's bar on the trading day before.
WITH own AS (SELECT date, symbol, close FROM store WHERE dataset = 'bar'),
dated AS (
    SELECT *, (SELECT max(t.date) FROM trading_days t WHERE t.date < own.date) AS previous_day
    FROM own
)
SELECT dated.*, own.close AS prev_close
FROM dated LEFT JOIN own ON own.symbol = dated.symbol AND own.date = previous_day
