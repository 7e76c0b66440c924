WITH places AS (
    SELECT part_no, cm, warehouse, opened + coalesce(moved, 0) AS balance
    FROM (SELECT part_no, cm, warehouse, max(opening_qty) AS opened FROM location_balances GROUP BY ALL)
    LEFT JOIN (SELECT part_no, cm, warehouse, sum(CASE ledger WHEN 'EXTRA' THEN -qty ELSE change END) AS moved
               FROM month_moves WHERE move_date IS NOT NULL GROUP BY ALL) USING (part_no, cm, warehouse)
    WHERE warehouse NOT IN ('', 'QC')
),
spans AS (
    SELECT *, abs(balance) AS size,
           sum(size) OVER (PARTITION BY part_no, cm, sign(balance) ORDER BY size DESC, warehouse) AS upto,
           coalesce(sum(balance) FILTER (balance > 0) OVER (PARTITION BY part_no, cm), 0) AS spare
    FROM places
)
SELECT * FROM (
    SELECT part_no, cm, rich.warehouse AS from_warehouse, poor.warehouse AS to_warehouse,
           least(rich.upto, poor.upto) - greatest(rich.upto - rich.size, poor.upto - poor.size) AS qty
    FROM spans rich JOIN spans poor USING (part_no, cm) WHERE rich.balance > 0 AND poor.balance < 0
    UNION ALL
    SELECT part_no, cm, NULL, warehouse, least(size, upto - spare) FROM spans WHERE balance < 0
) WHERE qty > 0
