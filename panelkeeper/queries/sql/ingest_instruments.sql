-- Every security, typed.
SELECT symbol, sec_name, listed_date, delisted_date,
       coalesce(delisted_date = '2038-01-01', false) AS still_listed, is_a_share, board
FROM securities
