-- The coverage of the six known datasets.
FROM covered_keys WHERE dataset IN ('bar', 'mv_basic', 'valuation', 'stock', 'index', 'etf')
