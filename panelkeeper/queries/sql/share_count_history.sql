-- A version starts wherever either share count changes.
WITH taken AS (
    SELECT symbol, date, ttl_shr, circ_shr, row_number() OVER w AS position,
           count(*) OVER (PARTITION BY symbol) AS total,
           [ttl_shr, circ_shr] IS DISTINCT FROM lag([ttl_shr, circ_shr]) OVER w AS starts
    FROM store WHERE dataset = 'mv_basic' AND ttl_shr IS NOT NULL AND circ_shr IS NOT NULL
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, (row_number() OVER w)::INT AS version_no, date AS valid_from,
       lead(date) OVER w AS valid_to, ttl_shr, circ_shr,
       coalesce(lead(position) OVER w, total + 1) - position AS observed_days
FROM taken WHERE starts WINDOW w AS (PARTITION BY symbol ORDER BY date)
