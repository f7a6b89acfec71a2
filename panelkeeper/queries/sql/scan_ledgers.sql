-- Both ledgers, row for row.
SELECT 'suspect' AS ledger, date, symbol, attempts, status, coalesce(reason, 'unknown') AS reason,
       last_seen
FROM retry_log WHERE run_no = 0
UNION ALL BY NAME SELECT 'no_data' AS ledger, * FROM no_data
