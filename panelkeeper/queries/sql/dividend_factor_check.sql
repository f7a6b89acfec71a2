-- Each step between two factors, with the dividend days inside it.
WITH steps AS (
    SELECT date, symbol, adj_factor, lag(date) OVER w AS previous_date,
           lag(adj_factor) OVER w AS previous_factor
    FROM last_roster WHERE adj_factor > 0 WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
counted AS (
    SELECT *, (SELECT count(DISTINCT d.date) FROM dividends d
               WHERE d.symbol = s.symbol AND d.date > previous_date AND d.date <= s.date) AS paid
    FROM steps s WHERE previous_date IS NOT NULL
)
SELECT date, symbol, previous_date, adj_factor / previous_factor AS factor_ratio,
       paid AS dividend_days,
       CASE WHEN adj_factor = previous_factor THEN 'no_adjustment' WHEN paid > 0 THEN 'matched'
            ELSE 'no_dividend' END AS verdict
FROM counted WHERE adj_factor <> previous_factor OR paid > 0
