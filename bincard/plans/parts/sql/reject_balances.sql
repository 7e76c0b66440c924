SELECT part_no, cm, coalesce(reject_opening, 0) AS reject_opening,
       coalesce(rejects_in, 0) AS reject_in, coalesce(rejects_out, 0) AS reject_out,
       coalesce(reject_opening, 0) + coalesce(rejects_in, 0) - coalesce(rejects_out, 0) AS reject_qty
FROM listed LEFT JOIN rejects USING (part_no, cm) LEFT JOIN month_totals USING (part_no, cm)
