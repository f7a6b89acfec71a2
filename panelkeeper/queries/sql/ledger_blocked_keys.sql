-- The keys of live entries.
SELECT date, symbol FROM live
