-- Each stored value against the last delivery of its own source.
WITH columns AS (
    SELECT 'bar' AS dataset, 'bar' AS endpoint,
           unnest(['open', 'high', 'low', 'close', 'volume', 'amount']) AS field
    UNION ALL SELECT 'mv_basic', 'mktvalue', unnest(['tot_mv', 'a_mv'])
    UNION ALL SELECT 'mv_basic', 'basic', unnest(['turnrate', 'ttl_shr', 'circ_shr'])
    UNION ALL SELECT 'valuation', 'valuation',
                     unnest(['pe_ttm', 'pe_ttm_cut', 'pb_mrq', 'ps_ttm', 'pcf_ttm_oper', 'dy_ttm'])
),
kept AS (
    FROM (SELECT * EXCLUDE (is_suspended, is_st) FROM store)
    UNPIVOT INCLUDE NULLS (ours FOR field IN (COLUMNS(* EXCLUDE (dataset, date, symbol))))
),
sent AS (
    FROM (SELECT 'bar' AS endpoint, * FROM last_bars
          UNION ALL BY NAME FROM last_metrics WHERE endpoint <> 'bar')
    UNPIVOT INCLUDE NULLS (
        theirs FOR field IN (COLUMNS(* EXCLUDE (endpoint, seq, date, symbol, received_at))))
)
SELECT dataset AS family, year(date)::INT AS year, field,
       count(*) - count(seq) AS undelivered,
       count(seq) FILTER (ours IS NOT DISTINCT FROM theirs) AS same,
       count(seq) FILTER (ours IS NOT NULL AND theirs IS NULL) AS only_stored,
       count(seq) FILTER (ours IS NULL AND theirs IS NOT NULL) AS only_delivered,
       count(seq) FILTER (ours <> theirs) AS different
FROM kept JOIN columns USING (dataset, field) LEFT JOIN sent USING (endpoint, date, symbol, field)
GROUP BY ALL
