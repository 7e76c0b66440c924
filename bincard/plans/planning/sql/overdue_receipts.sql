WITH gaps AS (
    SELECT *, move_date - lag(move_date) OVER (PARTITION BY part_no, cm ORDER BY move_date) AS gap
    FROM (SELECT DISTINCT part_no, cm, move_date FROM dated_moves
          WHERE ledger = 'RECEIPT' AND qty > 0 AND DATE '2024-03-20' - move_date BETWEEN 0 AND 90)
),
issues AS (
    SELECT part_no, cm, sum(qty) AS issued FROM dated_moves
    WHERE ledger = 'ISSUE' AND move_date BETWEEN DATE '2024-02-22' AND DATE '2024-03-20' GROUP BY ALL
)
SELECT part_no, cm, max(move_date) AS last_receipt_date, DATE '2024-03-20' - max(move_date) AS waiting_days,
       max(gap) AS longest_gap_days, balance, greatest(28 * balance::DOUBLE / issued, 0) AS cover_days
FROM gaps JOIN stock_today USING (part_no, cm) JOIN issues USING (part_no, cm)
WHERE issued > 0
GROUP BY part_no, cm, balance, issued
HAVING count(gap) >= 3 AND waiting_days > longest_gap_days
