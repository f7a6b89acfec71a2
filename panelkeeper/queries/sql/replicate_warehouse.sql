-- A sync rewrites the roster keys of needed days, drops expired entries and books new absences.
-- Both sides are compared one column at a time, with null as a value of its own.
WITH fresh AS (SELECT dataset, aligned.* FROM aligned JOIN needed USING (date)),
sides AS (
    SELECT true AS is_new, * FROM fresh
    UNION ALL BY NAME
    SELECT false AS is_new, * FROM store SEMI JOIN fresh USING (dataset, date, symbol)
),
family_cells AS (
    SELECT is_new, dataset, date, symbol, field, (value + 0)::TEXT AS value
    FROM (
        SELECT is_new, dataset, date, symbol,
               COLUMNS(* EXCLUDE (is_new, dataset, date, symbol, pre_close,
                                  has_bar, has_mv_basic, has_valuation))::DOUBLE
        FROM sides
    )
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (is_new, dataset, date, symbol))))
    WHERE dataset = CASE WHEN regexp_matches(field, '_ttm|_mrq$') THEN 'valuation'
                         WHEN regexp_matches(field, '_mv$|^turnrate$|_shr$') THEN 'mv_basic'
                         ELSE 'bar' END
),
ledgers AS (
    SELECT false AS is_new, * FROM no_data
    UNION SELECT true, * FROM live
    UNION SELECT true, date, symbol, 'boundary', TIMESTAMP '2026-01-30 18:00:00' FROM boundaries
),
compared AS (
    SELECT dataset, date, symbol, field,
           bool_or(is_new) AS in_source, bool_or(NOT is_new) AS in_copy,
           max(value) FILTER (is_new) AS new_value,
           new_value IS DISTINCT FROM max(value) FILTER (NOT is_new) AS differs
    FROM (
        FROM family_cells
        UNION ALL SELECT is_new, 'no_data', date, symbol, 'reason', reason FROM ledgers
        UNION ALL SELECT is_new, 'no_data', date, symbol, 'last_seen', last_seen::TEXT FROM ledgers
    )
    GROUP BY dataset, date, symbol, field
)
SELECT dataset, date, symbol,
       CASE WHEN NOT in_copy THEN 'insert' WHEN NOT in_source THEN 'delete'
            ELSE 'update' END AS change,
       if(in_source AND in_copy, string_agg(field, ',' ORDER BY field) FILTER (differs), NULL)
           AS fields,
       if(in_source AND in_copy, count(*) FILTER (differs AND new_value IS NULL), NULL)::INTEGER
           AS erased
FROM compared GROUP BY dataset, date, symbol, in_source, in_copy
HAVING NOT (in_source AND in_copy) OR bool_or(differs)
