-- The last roster delivery of each key with its first bar.
SELECT date, symbol, open, high, low, close, volume, amount,
       upper_limit, lower_limit, adj_factor, turn_rate, is_suspended, is_st
FROM aligned
