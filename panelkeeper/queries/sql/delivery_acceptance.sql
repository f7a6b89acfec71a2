-- The violations of each acceptance rule.
WITH own_drift AS (FROM drift SEMI JOIN families USING (dataset))
SELECT *, violations = 0 AS passed FROM (
    SELECT 'misaligned_keys' AS check_name, count(*) AS violations
    FROM (SELECT 1 FROM panel_store SEMI JOIN families USING (dataset)
          GROUP BY date, symbol HAVING count(*) < 3)
    UNION ALL
    SELECT 'suspended_with_prices', count(*) FROM store
    WHERE dataset = 'bar' AND is_suspended
      AND coalesce(open, high, low, close, volume, amount) IS NOT NULL
    UNION ALL SELECT 'drift_added', count(*) FROM own_drift WHERE kind = 'added'
    UNION ALL SELECT 'drift_removed', count(*) FROM own_drift WHERE kind = 'removed'
    UNION ALL
    SELECT 'stale_years', count(DISTINCT (dataset, year(date))) FROM own_drift WHERE kind = 'stale'
    UNION ALL
    SELECT 'missing_cells', count(*) FROM cell_states WHERE dataset <> 'stock' AND state = 'missing'
    UNION ALL SELECT 'flagged_days', count(*) FROM audited_days WHERE flagged
)
