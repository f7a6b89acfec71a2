-- An entry is reopened at the first 18:00 that lies strictly after its review time, from now on.
WITH timed AS (
    SELECT *, last_seen + to_days(if(reason IN ('anomaly', 'unknown'), 30, 365)) AS review_at
    FROM no_data
)
SELECT CASE WHEN review_at < TIMESTAMP '2026-01-30 18:00:00' THEN DATE '2026-01-30'
            WHEN hour(review_at) < 18 THEN review_at::DATE
            ELSE review_at::DATE + 1 END AS review_day,
       reason, count(*) AS entries, min(date) AS first_day, max(date) AS last_day
FROM timed GROUP BY ALL
