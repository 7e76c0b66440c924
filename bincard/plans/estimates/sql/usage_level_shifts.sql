WITH weekly AS (
    SELECT part_no, cm, week, ln(1 + coalesce(qty, 0)) AS level, coalesce(qty, 0) AS qty
    FROM (SELECT *, unnest(range(11)) AS week FROM (SELECT DISTINCT part_no, cm FROM usage))
    LEFT JOIN (SELECT part_no, cm, (move_date - DATE '2024-01-01') // 7 AS week, sum(qty) AS qty
               FROM usage GROUP BY ALL) USING (part_no, cm, week)
),
splits AS (
    SELECT part_no, cm, DATE '2024-01-01' + 7 * cut::INT AS shift_date,
           sum(qty) FILTER (week < cut) / cut AS week_qty_before,
           sum(qty) FILTER (week >= cut) / (11 - cut) AS week_qty_after,
           regr_r2(level, (week >= cut)::INT) AS explained
    FROM (SELECT *, unnest(range(3, 9)) AS cut FROM weekly)
    GROUP BY part_no, cm, cut HAVING min(qty) < max(qty)
)
SELECT * FROM splits WHERE round(explained, 9) >= 0.75
QUALIFY row_number() OVER (PARTITION BY part_no, cm ORDER BY round(explained, 9) DESC, shift_date) = 1
