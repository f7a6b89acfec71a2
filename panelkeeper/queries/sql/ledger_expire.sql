-- Live entries with their review time.
SELECT *, last_seen + to_days(if(reason IN ('anomaly', 'unknown'), 30, 365)) AS review_at FROM live
