-- The hundred earliest days with gaps, each with all its missing symbols.
SELECT date, (row_number() OVER (ORDER BY date))::INT AS day_no, count(*) AS missing_cells,
       string_agg(symbol, ',' ORDER BY symbol) AS symbols
FROM missing_stock GROUP BY date ORDER BY date LIMIT 100
