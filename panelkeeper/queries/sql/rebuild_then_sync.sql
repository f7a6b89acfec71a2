-- Gaps as judged by the stored keys and by the ledger without its purged entries.
WITH trusted AS (
    FROM live WHERE NOT (reason IN ('anomaly', 'unknown')
                         AND date IN (SELECT date FROM audited_days WHERE flagged))
),
gaps AS (
    SELECT date, dataset, count(*) AS missing_cells
    FROM cell_states ANTI JOIN panel_store USING (dataset, date, symbol)
    ANTI JOIN trusted USING (date, symbol)
    WHERE dataset <> 'stock' GROUP BY ALL
)
SELECT date, dataset AS family, gaps.missing_cells, count(r.symbol) AS written_rows,
       count(r.symbol) - count(s.symbol) AS new_rows, n.date IS NULL AS was_hidden
FROM gaps LEFT JOIN needed n USING (date, dataset)
LEFT JOIN last_roster r USING (date)
LEFT JOIN panel_store s USING (dataset, date, symbol)
GROUP BY ALL
