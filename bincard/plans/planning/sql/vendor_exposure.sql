WITH sources AS (
    SELECT *, count(*) OVER (PARTITION BY division, part_no) = 1 AS sole
    FROM (SELECT DISTINCT division, part_no, vendor_code FROM shares
          WHERE ratio > 0 AND vendor_code IS NOT NULL AND start_ymd <= '20240320' AND '20240320' < end_ymd)
),
in_use AS (
    SELECT part_no, cm, sum(qty) AS issued FROM dated_moves
    WHERE ledger = 'ISSUE' AND move_date BETWEEN DATE '2024-02-22' AND DATE '2024-03-20'
    GROUP BY ALL HAVING issued > 0
)
SELECT vendor_code, count(*) AS used_keys, count(*) FILTER (sole) AS sole_source_keys,
       count(*) FILTER (sole AND 2 * balance < issued) AS critical_keys,
       min(greatest(28 * balance / issued, 0)) FILTER (sole) AS days_to_first_stop
FROM stock_today JOIN in_use USING (part_no, cm) JOIN sources USING (division, part_no)
GROUP BY vendor_code
