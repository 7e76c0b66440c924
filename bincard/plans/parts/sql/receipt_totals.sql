SELECT part_no, cm, coalesce(sum(qty), 0) AS received_qty,
       sum(CASE WHEN qty < 0 THEN -qty ELSE 0 END) AS reject_out
FROM month_moves WHERE ledger = 'RECEIPT' GROUP BY ALL
