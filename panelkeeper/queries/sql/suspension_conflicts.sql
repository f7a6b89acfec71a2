-- Keys whose last deliveries disagree about a suspension.
FROM (
    SELECT date, symbol, is_suspended AS roster_suspended,
           CASE flag WHEN 1 THEN true WHEN 0 THEN false END AS status_suspended,
           coalesce(volume > 0, false) AS traded
    FROM last_roster FULL JOIN last_status USING (date, symbol)
    FULL JOIN last_bars USING (date, symbol)
)
WHERE (roster_suspended AND (NOT status_suspended OR traded))
   OR (status_suspended AND (NOT roster_suspended OR traded))
