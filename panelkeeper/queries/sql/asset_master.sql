-- The A-shares among the securities.
SELECT * EXCLUDE (is_a_share) FROM securities WHERE is_a_share
