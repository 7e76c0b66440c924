SELECT part_no, cm, left(move_ymd, 6) AS ym,
       coalesce(sum(qty) FILTER (ledger = 'RECEIPT'), 0) AS received_qty,
       coalesce(sum(qty) FILTER (ledger = 'ISSUE'), 0) AS issued_qty,
       coalesce(sum(qty) FILTER (ledger = 'EXTRA'), 0) AS extra_qty, count(*) AS row_count,
       max(CASE WHEN posted_at < TIMESTAMP '2024-03-01 00:00:00' THEN 1
                WHEN posted_at < TIMESTAMP '2024-03-20 06:00:00' THEN 2 ELSE 3 END) AS last_load
FROM dated_moves GROUP BY ALL
