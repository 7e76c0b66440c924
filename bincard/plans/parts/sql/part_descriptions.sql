SELECT l.part_no, l.cm, description,
       EXISTS (FROM master m WHERE m.part_no = l.part_no AND m.cm = l.cm) AS has_master
FROM listed l
LEFT JOIN (SELECT DISTINCT part_no, description FROM master WHERE description IS NOT NULL) USING (part_no)
