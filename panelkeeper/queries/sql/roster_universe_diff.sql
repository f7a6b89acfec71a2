-- Expected cells and roster keys that lack their counterpart.
SELECT date, symbol, 'absent_from_roster' AS kind
FROM expected SEMI JOIN roster USING (date) ANTI JOIN last_roster USING (date, symbol)
UNION ALL
SELECT date, symbol,
       CASE WHEN NOT is_a_share THEN 'not_a_share'
            WHEN symbol NOT IN (SELECT symbol FROM instruments) THEN 'unknown_instrument'
            ELSE 'outside_listing' END
FROM last_roster JOIN symbols USING (symbol)
SEMI JOIN history_days USING (date) ANTI JOIN expected USING (date, symbol)
