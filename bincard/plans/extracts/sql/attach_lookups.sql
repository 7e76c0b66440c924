SELECT part_no, cm, reject_opening, loc1, description
FROM listed LEFT JOIN rejects USING (part_no, cm) LEFT JOIN master USING (part_no, cm)
