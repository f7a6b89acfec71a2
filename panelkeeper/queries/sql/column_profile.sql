-- Each dataset's own numeric columns, by year.
SELECT dataset, year(date)::INT AS year, field, count(*) AS row_count,
       count(*) - count(value) AS null_count, count(*) FILTER (value <= 0) AS non_positive,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT * EXCLUDE (is_suspended, is_st) FROM store)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (dataset, date, symbol))))
WHERE list_contains(CASE
    WHEN dataset = 'bar' THEN ['open', 'high', 'low', 'close', 'volume', 'amount',
                               'upper_limit', 'lower_limit', 'adj_factor', 'turn_rate']
    WHEN dataset = 'mv_basic' THEN ['tot_mv', 'a_mv', 'turnrate', 'ttl_shr', 'circ_shr']
    WHEN dataset = 'valuation'
        THEN ['pe_ttm', 'pe_ttm_cut', 'pb_mrq', 'ps_ttm', 'pcf_ttm_oper', 'dy_ttm']
    WHEN dataset IN ('stock', 'index', 'etf')
        THEN ['open', 'high', 'low', 'close', 'volume', 'amount', 'pre_close'] END, field)
GROUP BY ALL
