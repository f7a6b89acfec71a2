-- Runs of flagged days that are neighbours in the trading calendar.
WITH flagged AS (
    SELECT date, symbol, 'suspended' AS kind FROM last_roster WHERE is_suspended
    UNION ALL SELECT date, symbol, 'st' FROM last_roster WHERE is_st
),
numbered AS (SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM trading_days)
SELECT symbol, kind, min(date) AS start_date, max(date) AS end_date, count(*) AS day_count
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY symbol, kind ORDER BY date) AS run
      FROM flagged JOIN numbered USING (date))
GROUP BY symbol, kind, run
