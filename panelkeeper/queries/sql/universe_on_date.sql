-- The A-shares listed on the last day of 2025.
SELECT * EXCLUDE (is_a_share) FROM securities
WHERE is_a_share AND DATE '2025-12-31' BETWEEN listed_date AND delisted_date
