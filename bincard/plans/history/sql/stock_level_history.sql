SELECT part_no, cm, min(day) AS valid_from, max(day) + 1 AS valid_to, balance
FROM (SELECT *, day - row_number() OVER (PARTITION BY part_no, cm, balance ORDER BY day)::INT AS run
      FROM daily_balances)
GROUP BY part_no, cm, balance, run
