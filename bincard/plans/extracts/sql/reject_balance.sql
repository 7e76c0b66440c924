SELECT part_no, cm, reject_opening,
       coalesce(reject_opening, 0) + coalesce(rejects_in, 0) - coalesce(rejects_out, 0) AS reject_qty
FROM rejects LEFT JOIN month_totals USING (part_no, cm)
