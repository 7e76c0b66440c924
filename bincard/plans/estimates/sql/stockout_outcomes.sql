-- The columns of stockout_risk that are not learned.
SELECT part_no, cm, max(balance) FILTER (day = DATE '2024-03-17') AS balance,
       bool_or(balance < 0) AS went_short
FROM daily_balances WHERE day >= DATE '2024-03-17' GROUP BY part_no, cm
HAVING max(daily_balances.balance) FILTER (day = DATE '2024-03-17') > 0
