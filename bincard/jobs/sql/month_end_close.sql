WITH march AS (SELECT * FROM dated_moves WHERE left(move_ymd, 6) = '202403'),
entries AS (
    SELECT 'TOTAL' AS book, part_no, cm, change FROM march WHERE change IS NOT NULL
    UNION ALL BY NAME
    SELECT 'WAREHOUSE' AS book, part_no, cm, warehouse, coalesce(change, -qty) AS change
    FROM march WHERE ledger IN ('RECEIPT', 'ISSUE', 'EXTRA')
    UNION ALL BY NAME
    SELECT 'REJECT' AS book, part_no, cm, change
    FROM march WHERE ledger = 'RECEIPT' AND qty < 0 OR ledger = 'ISSUE' AND reject_flag = 'R'
    UNION ALL BY NAME
    SELECT book, part_no, cm, CASE book WHEN 'WAREHOUSE' THEN warehouse END AS warehouse, opening_qty
    FROM openings
    WHERE ym = '202403' AND part_no <> '' AND cm IS NOT NULL AND book IN ('TOTAL', 'WAREHOUSE', 'REJECT')
)
SELECT '202404' AS ym, book, part_no, cm, warehouse,
       coalesce(max(opening_qty), 0) + coalesce(sum(change), 0) AS opening_qty
FROM entries WHERE book <> 'WAREHOUSE' OR warehouse IS NOT NULL GROUP BY ALL
