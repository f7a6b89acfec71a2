-- Each class takes the last deliveries of the symbols that it holds.
WITH held AS (FROM store WHERE dataset IN ('stock', 'index', 'etf')),
batch AS (
    SELECT *, true AS covered
    FROM last_bars JOIN (SELECT DISTINCT dataset, symbol FROM held) USING (symbol)
),
kept AS (
    SELECT held.*, c.symbol IS NOT NULL AS covered
    FROM held ANTI JOIN batch USING (dataset, date, symbol)
    LEFT JOIN covered_keys c USING (dataset, date, symbol)
)
SELECT dataset AS asset, date, symbol, open, high, low, close, volume, amount, pre_close, covered
FROM (FROM batch UNION ALL BY NAME FROM kept)
