-- The first problem of each delivery that has one.
SELECT DISTINCT feed, seq,
       CASE WHEN symbol IS NULL THEN 'no_symbol' WHEN date IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(symbol, '[A-Z]{4}\.[0-9]{6}') THEN 'bad_symbol'
            WHEN date NOT IN (SELECT date FROM trading_days) THEN 'not_trading_day' END AS problem,
       symbol, stamp
FROM (
    SELECT 'bar_feed' AS feed, seq, symbol, bob AS stamp FROM bar_feed
    UNION ALL SELECT 'roster_feed', seq, symbol, trade_date FROM roster_feed
    UNION ALL SELECT 'metric_feed', seq, symbol, trade_date FROM metric_feed
    UNION ALL SELECT 'status_feed', seq, symbol, trade_date FROM status_feed
    UNION ALL SELECT 'dividend_feed', seq, symbol, created_at FROM dividend_feed
) LEFT JOIN stamps USING (stamp)
WHERE symbol IS NULL OR date IS NULL OR NOT regexp_full_match(symbol, '[A-Z]{4}\.[0-9]{6}')
   OR date NOT IN (SELECT date FROM trading_days)
