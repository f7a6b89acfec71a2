-- Missing stock cells without any delivery.
SELECT date, symbol FROM missing_stock ANTI JOIN bars USING (date, symbol)
