-- A family holds a day's whole roster once any roster key of that day has a delivery for it.
WITH latest AS (
    SELECT date, symbol, open, high, low, close, volume, amount,
           upper_limit, lower_limit, adj_factor, turn_rate, is_suspended, is_st,
           m.tot_mv, m.a_mv, s.turnrate, s.ttl_shr, s.circ_shr,
           v.pe_ttm, v.pe_ttm_cut, v.pb_mrq, v.ps_ttm, v.pcf_ttm_oper, v.dy_ttm,
           count(b.seq) OVER day AS bar_keys, count(coalesce(m.seq, s.seq)) OVER day AS mv_keys,
           count(v.seq) OVER day AS valuation_keys
    FROM last_roster SEMI JOIN history_days USING (date)
    LEFT JOIN last_bars b USING (date, symbol)
    LEFT JOIN (FROM last_metrics WHERE endpoint = 'mktvalue') m USING (date, symbol)
    LEFT JOIN (FROM last_metrics WHERE endpoint = 'basic') s USING (date, symbol)
    LEFT JOIN (FROM last_metrics WHERE endpoint = 'valuation') v USING (date, symbol)
    WINDOW day AS (PARTITION BY date)
)
SELECT 'bar' AS dataset, date, symbol, open, high, low, close, volume, amount,
       upper_limit, lower_limit, adj_factor, turn_rate, is_suspended, is_st
FROM latest WHERE bar_keys > 0
UNION ALL BY NAME
SELECT 'mv_basic' AS dataset, date, symbol, tot_mv, a_mv, turnrate, ttl_shr, circ_shr
FROM latest WHERE mv_keys > 0
UNION ALL BY NAME
SELECT 'valuation' AS dataset, date, symbol,
       pe_ttm, pe_ttm_cut, pb_mrq, ps_ttm, pcf_ttm_oper, dy_ttm
FROM latest WHERE valuation_keys > 0
