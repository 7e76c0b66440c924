SELECT part_no, cm,
       CASE WHEN stored_inventory IS NULL THEN 'insert' WHEN new_inventory IS NULL THEN 'keep'
           ELSE 'update' END AS action,
       stored_inventory, new_inventory
FROM (SELECT part_no, cm, max(inventory) FILTER (day = DATE '2024-02-29') AS stored_inventory,
             max(inventory) FILTER (day = DATE '2024-03-20') AS new_inventory
      FROM run_inventories GROUP BY ALL)
WHERE stored_inventory IS NOT NULL OR new_inventory IS NOT NULL
