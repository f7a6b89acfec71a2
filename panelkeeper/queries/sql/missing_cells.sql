-- Expected cells with neither stock coverage nor a live entry.
SELECT date, symbol FROM missing_stock
