SELECT ym, part_no, cm, coalesce(issued, 0) AS issued_qty, sum(balance) / count(*) AS mean_balance,
       min(balance) AS min_balance, max(balance) AS max_balance,
       CASE WHEN mean_balance > 0 THEN issued_qty / mean_balance END AS turnover
FROM daily_balances
LEFT JOIN (SELECT left(move_ymd, 6) AS ym, part_no, cm, sum(qty) AS issued
           FROM dated_moves WHERE ledger = 'ISSUE' GROUP BY ALL) USING (ym, part_no, cm)
GROUP BY ym, part_no, cm, issued
