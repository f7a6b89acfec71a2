-- Stock rows whose bar row is absent, padded or different.
FROM (
    SELECT date, symbol,
           CASE WHEN b.symbol IS NULL THEN 'absent'
                WHEN coalesce(b.open, b.high, b.low, b.close, b.volume, b.amount) IS NULL
                THEN 'padded' ELSE 'different' END AS kind,
           if(b.symbol IS NULL, NULL, concat_ws(',',
               if(s.open IS DISTINCT FROM b.open, 'open', NULL),
               if(s.high IS DISTINCT FROM b.high, 'high', NULL),
               if(s.low IS DISTINCT FROM b.low, 'low', NULL),
               if(s.close IS DISTINCT FROM b.close, 'close', NULL),
               if(s.volume IS DISTINCT FROM b.volume, 'volume', NULL),
               if(s.amount IS DISTINCT FROM b.amount, 'amount', NULL))) AS fields,
           s.close AS stock_close, b.close AS bar_close
    FROM store s LEFT JOIN (FROM store WHERE dataset = 'bar') b USING (date, symbol)
    WHERE s.dataset = 'stock'
) WHERE fields IS DISTINCT FROM ''
