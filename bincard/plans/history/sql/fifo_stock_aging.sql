WITH receipts AS (
    SELECT *, sum(qty) OVER (PARTITION BY part_no, cm ORDER BY age) - qty AS newer
    FROM (SELECT part_no, cm, DATE '2024-03-20' - move_date AS age, sum(qty) AS qty
          FROM dated_moves WHERE ledger = 'RECEIPT' AND qty > 0 AND move_date <= DATE '2024-03-20'
          GROUP BY ALL)
),
assigned AS (
    SELECT part_no, cm, balance, age, greatest(least(qty, balance - newer), 0) AS qty
    FROM stock_today LEFT JOIN receipts USING (part_no, cm) WHERE balance > 0
)
SELECT part_no, cm, balance, coalesce(sum(qty) FILTER (age <= 7), 0) AS age_0_7,
       coalesce(sum(qty) FILTER (age BETWEEN 8 AND 30), 0) AS age_8_30,
       coalesce(sum(qty) FILTER (age BETWEEN 31 AND 60), 0) AS age_31_60,
       coalesce(sum(qty) FILTER (age > 60), 0) AS age_over_60, balance - sum(qty) AS untraced_qty
FROM assigned GROUP BY part_no, cm, balance
