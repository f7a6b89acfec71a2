-- Stored keys join the coverage, and no key leaves it.
FROM (FROM coverage UNION SELECT dataset, date, symbol FROM panel_store)
SEMI JOIN families USING (dataset)
