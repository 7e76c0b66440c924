SELECT *, CASE WHEN balance = 0 THEN 'zero' WHEN balance <> floor(balance) THEN 'fraction'
               WHEN balance NOT BETWEEN -2147483648 AND 2147483647 THEN 'range'
                   ELSE 'repeated_opening' END AS cause
FROM (SELECT part_no, cm, arg_max(inventory, day) AS inventory,
             max(day) FILTER (inventory IS NOT NULL) AS written_date,
             arg_max(balance, day) AS balance
      FROM run_inventories WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-03-20' GROUP BY part_no, cm)
WHERE inventory <> balance
