SELECT part_no, cm, balance, last_issue_date, (DATE '2024-03-20' - last_issue_date)::INT AS idle_days,
       EXISTS (FROM master m
               WHERE m.part_no = s.part_no AND m.cm = s.cm AND status_code IN ('1', '2')) AS written_off
FROM stock_today s
LEFT JOIN (SELECT part_no, cm, max(move_date) AS last_issue_date FROM dated_moves
           WHERE ledger = 'ISSUE' AND qty > 0 AND move_date <= DATE '2024-03-20' GROUP BY ALL)
               USING (part_no, cm)
WHERE balance > 0 AND (idle_days IS NULL OR idle_days >= 60)
