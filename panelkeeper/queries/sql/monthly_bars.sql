-- Fully priced bars by symbol and month.
SELECT *, (SELECT count(*) FROM trading_days WHERE date_trunc('month', date) = month) AS month_days
FROM (
    SELECT symbol, date_trunc('month', date)::DATE AS month, first(open ORDER BY date) AS open,
           max(high) AS high, min(low) AS low, last(close ORDER BY date) AS close,
           sum(volume) AS volume, sum(amount) AS amount, count(*) AS traded_days
    FROM store WHERE dataset = 'bar' AND list_count([open, high, low, close]) = 4 GROUP BY 1, 2
)
