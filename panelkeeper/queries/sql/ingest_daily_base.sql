-- The last roster delivery of each key on a trading day.
SELECT date, symbol, pre_close, upper_limit, lower_limit, adj_factor, turn_rate, is_suspended, is_st
FROM last_roster SEMI JOIN history_days USING (date)
