SELECT set_no, part_no, cm, balance
FROM (VALUES (1, '20240131'), (2, '20240229'), (3, '20240320')) AS sets(set_no, ymd) JOIN run_balances
    USING (ymd)
UNION ALL
SELECT 4, part_no, cm, opening_qty + coalesce(received, 0) - coalesce(issued, 0)
FROM openings LEFT JOIN month_totals USING (part_no, cm)
WHERE book = 'TOTAL' AND cm IS NOT NULL AND ym = '202403'' OR ''1''=''1'
