SELECT item.name AS model, component.name AS part_no, component.cm AS cm, sum(qty) AS qty_per_unit,
       min(level) AS min_level, max(level) AS max_level, is_leaf
FROM bill_paths WHERE item.cm IS NULL GROUP BY ALL
