SELECT part_no, cm, opening_qty, coalesce(received, 0) AS received_qty, coalesce(issued, 0) AS issued_qty,
       opening_qty + coalesce(received, 0) - coalesce(issued, 0) AS balance
FROM listed LEFT JOIN month_totals USING (part_no, cm)
