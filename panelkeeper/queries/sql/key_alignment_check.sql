-- Keys that fewer than three families store.
SELECT date, symbol, bool_or(dataset = 'bar') AS in_bar,
       bool_or(dataset = 'mv_basic') AS in_mv_basic, bool_or(dataset = 'valuation') AS in_valuation
FROM panel_store SEMI JOIN families USING (dataset) GROUP BY date, symbol HAVING count(*) < 3
