-- The entries that are no longer live, with their review time.
SELECT *, last_seen + to_days(if(reason IN ('anomaly', 'unknown'), 30, 365)) AS review_at
FROM no_data ANTI JOIN live USING (date, symbol)
