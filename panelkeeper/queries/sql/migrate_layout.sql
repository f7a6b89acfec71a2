-- The winning cache row of a key replaces its stock row whole.
SELECT *, true AS covered FROM cache_bars
UNION ALL
SELECT date, symbol, open, high, low, close, volume, amount, pre_close, c.symbol IS NOT NULL
FROM store ANTI JOIN cache_bars USING (date, symbol)
LEFT JOIN covered_keys c USING (dataset, date, symbol) WHERE dataset = 'stock'
