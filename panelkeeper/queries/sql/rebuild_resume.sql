-- The first run does the first half of the years, so the second finds no drift in those.
WITH sides AS (
    SELECT dataset, date, symbol, bool_or(side = 1) AS is_stored, bool_or(side = 2) AS is_covered
    FROM (
        SELECT dataset, date, symbol, 1 AS side FROM panel_store
        UNION ALL SELECT dataset, date, symbol, 2 FROM coverage
    ) SEMI JOIN families USING (dataset)
    GROUP BY ALL
), years AS (
    SELECT dataset AS family, year(date)::INTEGER AS year,
           count(*) FILTER (is_stored) AS covered_rows,
           count(*) FILTER (NOT is_covered) AS added,
           count(*) FILTER (NOT is_stored) AS removed
    FROM sides GROUP BY ALL HAVING covered_rows > 0
), ordered AS (
    SELECT *, (sum(covered_rows) OVER in_order)::BIGINT AS total_rows,
           row_number() OVER in_order <= count(*) OVER () // 2 AS is_early
    FROM years WINDOW in_order AS (ORDER BY family, year)
)
SELECT run_no, family, year, covered_rows, total_rows,
       if(run_no = 2 AND is_early, 0, added) AS drift_added,
       if(run_no = 2 AND is_early, 0, removed) AS drift_removed
FROM ordered JOIN (VALUES (1), (2)) runs(run_no) ON run_no = 2 OR is_early
