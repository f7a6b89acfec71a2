-- The three families side by side.
SELECT date, symbol, sec_name, board,
       list_count([b.dataset, m.dataset, v.dataset])::INT AS families,
       b.open, b.high, b.low, b.close, b.volume, b.amount,
       b.upper_limit, b.lower_limit, b.adj_factor, b.turn_rate, b.is_suspended, b.is_st,
       m.tot_mv, m.a_mv, m.turnrate, m.ttl_shr, m.circ_shr,
       v.pe_ttm, v.pe_ttm_cut, v.pb_mrq, v.ps_ttm, v.pcf_ttm_oper, v.dy_ttm
FROM (FROM store WHERE dataset = 'bar') b
FULL JOIN (FROM store WHERE dataset = 'mv_basic') m USING (date, symbol)
FULL JOIN (FROM store WHERE dataset = 'valuation') v USING (date, symbol)
JOIN symbols USING (symbol) LEFT JOIN instruments USING (symbol)
