SELECT part_no, cm, min(day) AS first_date, max(day) AS last_date, count(*)::INT AS day_count,
       min(balance) AS lowest_balance, first(day ORDER BY balance, day) AS lowest_date,
       max(day) = DATE '2024-03-31' AS ongoing
FROM (SELECT *, day - row_number() OVER (PARTITION BY part_no, cm ORDER BY day)::INT AS run
      FROM daily_balances WHERE balance < 0)
GROUP BY part_no, cm, run
