SELECT if(item.cm IS NULL, 'MODEL', 'PART') AS parent_kind, item.name AS parent, item.cm AS parent_cm,
       sum(qty * coalesce(leaf.standard_cost, 0)) AS material_cost,
       count(DISTINCT component) FILTER (leaf.standard_cost IS NULL) AS uncosted_parts, own.standard_cost
FROM bill_paths
LEFT JOIN standards leaf ON leaf.part_no = component.name AND leaf.cm = component.cm
LEFT JOIN standards own ON own.part_no = item.name AND own.cm = item.cm
WHERE is_leaf GROUP BY ALL
