-- Stored rows of the three asset classes in the range.
SELECT dataset AS asset, date, symbol, open, high, low, close, volume, amount, pre_close FROM store
WHERE dataset IN ('stock', 'index', 'etf') AND date BETWEEN '2017-12-15' AND '2026-01-15'
