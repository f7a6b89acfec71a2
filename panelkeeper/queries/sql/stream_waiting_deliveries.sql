-- The latest deliveries of the history's trading days whose key no roster lists.
SELECT date, symbol, source, seq
FROM (
    SELECT date, symbol, 'bar' AS source, seq FROM last_bars
    UNION ALL
    SELECT date, symbol, endpoint, seq FROM last_metrics
    WHERE endpoint IN ('mktvalue', 'basic', 'valuation')
)
SEMI JOIN history_days USING (date) ANTI JOIN roster USING (date, symbol)
