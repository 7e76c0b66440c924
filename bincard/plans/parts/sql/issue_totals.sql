SELECT part_no, cm, coalesce(sum(qty), 0) AS issued_qty,
       coalesce(-sum(qty) FILTER (reject_flag = 'R'), 0) AS reject_in
FROM month_moves WHERE ledger = 'ISSUE' GROUP BY ALL
