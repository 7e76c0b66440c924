SELECT part_no, cm, day AS stock_date, balance - sum(change) AS known_balance, balance AS final_balance,
       count(*) AS late_rows
FROM daily_balances JOIN (SELECT *, left(move_ymd, 6) AS ym FROM dated_moves) USING (part_no, cm, ym)
WHERE change IS NOT NULL AND move_date <= day AND posted_at::DATE > day
GROUP BY part_no, cm, day, balance
