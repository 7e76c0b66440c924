SELECT part_no, cm, balance, coalesce(issued, 0) AS issued_28d,
       CASE WHEN balance <= 0 THEN 0 WHEN issued > 0 THEN 28 * balance / issued END AS cover_days,
       CASE WHEN balance <= 0 THEN 'out' WHEN 4 * balance < issued THEN 'low' ELSE 'ok' END AS alert
FROM stock_today
LEFT JOIN (SELECT part_no, cm, sum(qty) AS issued FROM dated_moves
           WHERE ledger = 'ISSUE' AND move_date BETWEEN DATE '2024-02-22' AND DATE '2024-03-20' GROUP BY ALL)
    USING (part_no, cm)
