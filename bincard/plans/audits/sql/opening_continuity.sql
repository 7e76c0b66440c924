WITH closed AS (
    SELECT ym, part_no, cm, balance AS closing_qty FROM daily_balances
    WHERE day IN (DATE '2024-01-31', DATE '2024-02-29')
),
reopened AS (
    SELECT CASE ym WHEN '202402' THEN '202401' ELSE '202402' END AS ym, part_no, cm,
           opening_qty AS next_opening_qty
    FROM key_openings WHERE ym IN ('202402', '202403')
)
SELECT ym, part_no, cm, closing_qty, next_opening_qty, next_opening_qty - closing_qty AS difference,
       CASE WHEN closing_qty IS NULL THEN 'new' WHEN next_opening_qty IS NULL THEN 'dropped'
           ELSE 'differs' END AS finding
FROM closed FULL JOIN reopened USING (ym, part_no, cm)
WHERE closing_qty IS DISTINCT FROM next_opening_qty
