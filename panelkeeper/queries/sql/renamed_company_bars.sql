-- The last delivered bars of every linked symbol, under the symbol that ends its chain.
SELECT date, current_symbol AS symbol, chains.symbol AS traded_as,
       open, high, low, close, volume, amount, pre_close
FROM last_bars JOIN chains USING (symbol) SEMI JOIN trading_days USING (date)
