-- The four kinds of event in the stored bars.
WITH own AS (FROM store WHERE dataset = 'bar')
SELECT date, symbol, 'limit_up' AS kind, close AS event_value FROM own WHERE close = upper_limit
UNION ALL SELECT date, symbol, 'limit_down', close FROM own WHERE close = lower_limit
UNION ALL SELECT date, symbol, 'suspension', NULL FROM own WHERE is_suspended
UNION ALL
SELECT date, symbol, 'ex_rights', adj_factor / earlier
FROM (SELECT *, lag(adj_factor) OVER (PARTITION BY symbol ORDER BY date) AS earlier
      FROM own WHERE adj_factor > 0)
WHERE adj_factor <> earlier
