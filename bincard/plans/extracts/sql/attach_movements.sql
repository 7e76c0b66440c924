SELECT part_no, cm, opening_qty, coalesce(extra, 0) AS extra_qty
FROM listed
LEFT JOIN (SELECT part_no, cm, sum(qty) AS extra FROM month_moves WHERE ledger = 'EXTRA' GROUP BY ALL)
    USING (part_no, cm)
