SELECT * EXCLUDE (move_date) REPLACE (CASE ledger WHEN 'ISSUE' THEN reject_flag END AS reject_flag)
FROM movements WHERE ledger IN ('ISSUE', 'EXTRA')
