-- Booking a key again replaces its reason and its time.
WITH booked AS (
    SELECT date, symbol, 'suspended' AS reason, TIMESTAMP '2026-01-30 18:00:00' AS last_seen
    FROM last_roster SEMI JOIN expected USING (date, symbol) WHERE is_suspended
)
FROM booked UNION ALL (FROM no_data ANTI JOIN booked USING (date, symbol))
