-- Every usable bar of a known A-share, repeats included.
SELECT * EXCLUDE (received_at) FROM bars
WHERE date BETWEEN '2016-01-01' AND '2026-01-30'
  AND symbol IN (SELECT symbol FROM securities WHERE is_a_share)
