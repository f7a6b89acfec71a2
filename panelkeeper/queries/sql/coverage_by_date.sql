-- The covered symbols of each dataset and day.
SELECT dataset, date, count(*) AS symbol_count, string_agg(symbol, ',' ORDER BY symbol) AS symbols
FROM covered_keys GROUP BY dataset, date
