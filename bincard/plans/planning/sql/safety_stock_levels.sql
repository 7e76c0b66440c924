WITH windows AS (
    SELECT part_no, cm, day,
           sum(coalesce(qty, 0)) OVER (PARTITION BY part_no, cm ORDER BY day ROWS 6 PRECEDING) AS used
    FROM (SELECT * FROM (SELECT DISTINCT part_no, cm FROM usage), days)
    LEFT JOIN (SELECT part_no, cm, move_date AS day, sum(qty) AS qty FROM usage GROUP BY ALL)
        USING (part_no, cm, day)
)
SELECT part_no, cm, sum(used) / 85 AS mean_week_qty, max(used) AS peak_week_qty,
       list_sort(list(used))[81] AS reorder_level, greatest(reorder_level - mean_week_qty, 0) AS safety_qty
FROM windows WHERE day >= DATE '2024-01-07' GROUP BY part_no, cm
