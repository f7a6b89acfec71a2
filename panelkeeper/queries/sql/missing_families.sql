-- At 17:00 today is not settled, and entries expire against that time.
SELECT date, dataset AS family, count(*) AS missing_cells
FROM cell_states
ANTI JOIN (
    FROM no_data
    WHERE last_seen IS NULL
       OR last_seen >= TIMESTAMP '2026-01-30 17:00:00'
                       - to_days(if(reason IN ('anomaly', 'unknown'), 30, 365))
) USING (date, symbol)
WHERE date < '2026-01-30' AND dataset <> 'stock' AND state <> 'covered'
GROUP BY ALL
