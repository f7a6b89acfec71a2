-- Positive closes times the latest positive factor.
WITH own AS (FROM store WHERE dataset = 'bar'),
adjusted AS (
    SELECT b.date, b.symbol, b.close, coalesce(f.adj_factor, 1.0) AS factor,
           b.close * factor AS back_close
    FROM own b ASOF LEFT JOIN (FROM own WHERE adj_factor > 0) f
        ON b.symbol = f.symbol AND b.date >= f.date
    WHERE b.close > 0
)
SELECT *, back_close / arg_max(factor, date) OVER (PARTITION BY symbol) AS forward_close,
       back_close / lag(back_close) OVER (PARTITION BY symbol ORDER BY date) AS growth
FROM adjusted
