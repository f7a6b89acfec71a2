-- The gaps at 2026-03-02 18:00 if one panel sync runs now and nothing is delivered in between.
WITH later_cells AS (
    SELECT date, symbol, unnest(['bar', 'mv_basic', 'valuation']) AS dataset
    FROM trading_days JOIN securities ON date BETWEEN listed_date AND delisted_date
    WHERE is_a_share AND date BETWEEN '2016-01-01' AND '2026-03-02'
),
covered AS (
    FROM covered_keys
    UNION SELECT dataset, date, symbol FROM last_roster JOIN needed USING (date)
),
still_live AS (
    SELECT date, symbol FROM no_data
    WHERE last_seen IS NULL
       OR last_seen >= TIMESTAMP '2026-03-02 18:00:00'
                       - to_days(if(reason IN ('anomaly', 'unknown'), 30, 365))
    UNION FROM boundaries
)
SELECT date, count(*) FILTER (dataset = 'bar') AS bar_missing,
       count(*) FILTER (dataset = 'mv_basic') AS mv_basic_missing,
       count(*) FILTER (dataset = 'valuation') AS valuation_missing
FROM later_cells
ANTI JOIN covered USING (dataset, date, symbol) ANTI JOIN still_live USING (date, symbol)
GROUP BY date
