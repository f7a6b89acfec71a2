-- Needed days get the aligned roster; every other stored family row stays.
WITH fresh AS (SELECT dataset, aligned.* FROM aligned JOIN needed USING (date)),
merged AS (
    FROM fresh UNION ALL BY NAME (FROM store ANTI JOIN fresh USING (dataset, date, symbol))
)
SELECT dataset, date, symbol, open, high, low, close, volume, amount,
       upper_limit, lower_limit, adj_factor, turn_rate, is_suspended, is_st
FROM merged WHERE dataset = 'bar'
UNION ALL BY NAME
SELECT dataset, date, symbol, tot_mv, a_mv, turnrate, ttl_shr, circ_shr
FROM merged WHERE dataset = 'mv_basic'
UNION ALL BY NAME
SELECT dataset, date, symbol, pe_ttm, pe_ttm_cut, pb_mrq, ps_ttm, pcf_ttm_oper, dy_ttm
FROM merged WHERE dataset = 'valuation'
