-- Of the latest deliveries whose key no roster lists, those of days over 365 days ago are evicted.
SELECT date, symbol, source, seq, DATE '2026-01-30' - date > 365 AS is_evicted
FROM (
    SELECT date, symbol, 'bar' AS source, seq FROM last_bars
    UNION ALL
    SELECT date, symbol, endpoint, seq FROM last_metrics
    WHERE endpoint IN ('mktvalue', 'basic', 'valuation')
)
SEMI JOIN history_days USING (date) ANTI JOIN roster USING (date, symbol)
