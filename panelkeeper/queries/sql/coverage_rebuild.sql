-- Rebuilt coverage is exactly the stored keys.
SELECT dataset, date, symbol FROM panel_store
WHERE dataset IN ('bar', 'mv_basic', 'valuation', 'stock', 'index', 'etf')
