-- The aligned roster of every day that has an expected cell.
SELECT * EXCLUDE (has_bar, has_mv_basic, has_valuation),
       NOT (has_bar AND has_mv_basic AND has_valuation) AS booked
FROM aligned WHERE date IN (SELECT date FROM expected)
