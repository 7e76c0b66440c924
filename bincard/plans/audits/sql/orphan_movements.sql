SELECT ledger, part_no, cm, warehouse,
       CASE WHEN part_no IS NULL OR part_no = '' OR cm IS NULL THEN 'no_key'
            WHEN NOT EXISTS (FROM listed o WHERE o.part_no = m.part_no AND o.cm = m.cm) THEN 'no_opening'
            WHEN NOT EXISTS (FROM openings o
                             WHERE book = 'WAREHOUSE' AND ym = '202403' AND o.part_no = m.part_no
                                               AND o.cm = m.cm AND o.warehouse = m.warehouse)
                                                   THEN 'no_warehouse_opening'
       END AS reason,
       row_count, qty
FROM (SELECT ledger, part_no, cm, warehouse, count(*) AS row_count, coalesce(sum(qty), 0) AS qty
      FROM movements WHERE move_ymd BETWEEN '20240301' AND '20240320' GROUP BY ALL) m
WHERE reason IS NOT NULL
