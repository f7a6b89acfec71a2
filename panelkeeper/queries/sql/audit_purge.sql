-- The ledger without the unexplained absences of flagged days.
FROM no_data
WHERE NOT (reason IN ('anomaly', 'unknown')
           AND date IN (SELECT date FROM audited_days WHERE flagged))
