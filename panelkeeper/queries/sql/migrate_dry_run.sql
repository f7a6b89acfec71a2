-- The cache's size, and its keys that the stock store lacks or holds with other values.
SELECT (SELECT count(DISTINCT file_name) FROM cache_rows) AS legacy_files,
       (SELECT count(*) FROM cache_rows) AS legacy_rows,
       count(*) AS distinct_keys, count(*) FILTER (s.symbol IS NULL) AS new_keys,
       count(s.symbol) FILTER (
           [c.open, c.high, c.low, c.close, c.volume, c.amount, c.pre_close] IS DISTINCT FROM
           [s.open, s.high, s.low, s.close, s.volume, s.amount, s.pre_close]) AS changed_keys
FROM cache_bars c LEFT JOIN (FROM store WHERE dataset = 'stock') s USING (date, symbol)
