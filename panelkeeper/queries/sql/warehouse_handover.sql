-- One row per delivered path. A ledger is listed even if it is empty.
WITH own_values AS (
    SELECT dataset || '/' || year(date) || '.parquet' AS file, date, symbol,
           CASE dataset
               WHEN 'bar' THEN [open, high, low, close, volume, amount, upper_limit, lower_limit,
                                adj_factor, turn_rate, is_suspended::DOUBLE, is_st::DOUBLE]
               WHEN 'mv_basic' THEN [tot_mv, a_mv, turnrate, ttl_shr, circ_shr]
               ELSE [pe_ttm, pe_ttm_cut, pb_mrq, ps_ttm, pcf_ttm_oper, dy_ttm]
           END AS numbers
    FROM panel_store SEMI JOIN families USING (dataset)
), delivered AS (
    SELECT 'meta/' || file AS path, date, symbol,
           len([x FOR x IN numbers IF x IS NULL OR x::TEXT = 'nan']) AS nulls
    FROM own_values
    UNION ALL SELECT 'meta_coverage/' || file, date, symbol, 0 FROM own_values
    UNION ALL
    SELECT 'status/no_data.parquet', date, symbol, (reason IS NULL)::INT + (last_seen IS NULL)::INT
    FROM no_data
    UNION ALL
    SELECT 'status/suspect.parquet', date, symbol, (reason IS NULL)::INT + (last_seen IS NULL)::INT
    FROM retry_log WHERE run_no = 0
    UNION ALL SELECT unnest(['status/no_data.parquet', 'status/suspect.parquet']), NULL, NULL, NULL
)
SELECT path, count(date) AS row_count, count(DISTINCT date) AS day_count,
       count(DISTINCT symbol) AS symbol_count, coalesce(sum(nulls), 0)::BIGINT AS null_values,
       min(date) AS first_day, max(date) AS last_day
FROM delivered GROUP BY path
