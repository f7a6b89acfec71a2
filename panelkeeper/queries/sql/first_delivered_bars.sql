-- The bar with the lowest seq of each key.
SELECT date, symbol, * EXCLUDE (date, symbol, received_at) FROM first_bars
