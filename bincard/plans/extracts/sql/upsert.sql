SELECT part_no, cm, arg_max(inventory, day) AS inventory,
       CASE WHEN count(*) > 1 THEN TIMESTAMP '2024-03-20 06:00:00'
            WHEN min(day) = DATE '2024-03-01' THEN TIMESTAMP '2024-03-01 00:00:00' END AS updated_at
FROM run_inventories
WHERE day IN (DATE '2024-03-01', DATE '2024-03-20') AND run_inventories.inventory IS NOT NULL
GROUP BY part_no, cm
