-- Three attempts confirm a key as absent.
SELECT date, symbol, if(attempts >= 3, 'no_data', 'suspect') AS ledger, attempts, reason,
       if(attempts >= 3, TIMESTAMP '2026-01-30 18:00:00', last_seen) AS last_seen
FROM tallied_attempts
