WITH needs AS (
    SELECT part_no, cm, division, coalesce(issued, 0) - balance AS need_qty
    FROM stock_today
    LEFT JOIN (SELECT part_no, cm, sum(qty) AS issued FROM dated_moves
               WHERE ledger = 'ISSUE' AND move_date BETWEEN DATE '2024-03-07' AND DATE '2024-03-20'
               GROUP BY ALL)
        USING (part_no, cm)
),
vendors AS (
    SELECT *, sum(own) OVER (PARTITION BY division, part_no) AS whole
    FROM (SELECT division, part_no, vendor_code, (sum(ratio) * 10000)::HUGEINT AS own FROM shares
          WHERE ratio > 0 AND vendor_code IS NOT NULL AND start_ymd <= '20240320' AND '20240320' < end_ymd
          GROUP BY ALL)
)
SELECT part_no, cm, vendor_code, need_qty,
       (((need_qty * 10000)::HUGEINT * coalesce(own, 1) - 1)
           // (10000 * coalesce(whole, 1)) + 1)::DECIMAL(28, 4) AS order_qty
FROM needs LEFT JOIN vendors USING (division, part_no) WHERE need_qty > 0
