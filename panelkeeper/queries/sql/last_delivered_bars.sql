-- The bar with the highest seq of each key.
SELECT date, symbol, * EXCLUDE (date, symbol, received_at) FROM last_bars
