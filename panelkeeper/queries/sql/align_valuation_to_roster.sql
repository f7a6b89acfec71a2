-- Each roster key with its first valuation.
SELECT date, symbol, has_valuation AS returned,
       pe_ttm, pe_ttm_cut, pb_mrq, ps_ttm, pcf_ttm_oper, dy_ttm
FROM aligned
