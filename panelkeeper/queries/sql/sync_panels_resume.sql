-- Three partial runs must leave the coverage of one whole run.
WITH facts AS (
    SELECT dataset, date, symbol, 'synced' AS fact FROM last_roster JOIN needed USING (date)
    UNION ALL SELECT dataset, date, symbol, 'covered' FROM coverage
    UNION ALL SELECT dataset, date, symbol, 'stored' FROM panel_store
)
SELECT dataset, date, symbol, bool_or(fact <> 'covered') AS stored,
       NOT bool_or(fact = 'covered') AS is_new
FROM facts SEMI JOIN families USING (dataset)
GROUP BY ALL HAVING bool_or(fact <> 'stored')
