-- Live entries that something else contradicts.
FROM (
    SELECT date, symbol, reason, e.symbol IS NULL AS not_expected,
           reason <> 'boundary' AND b.symbol IS NOT NULL AS bar_available,
           coalesce(flag = CASE reason WHEN 'suspended' THEN 0 WHEN 'anomaly' THEN 1 END, false)
               AS status_differs
    FROM live LEFT JOIN expected e USING (date, symbol)
    LEFT JOIN (SELECT DISTINCT date, symbol FROM bars WHERE close IS NOT NULL) b
        USING (date, symbol)
    LEFT JOIN last_status USING (date, symbol)
) WHERE not_expected OR bar_available OR status_differs
