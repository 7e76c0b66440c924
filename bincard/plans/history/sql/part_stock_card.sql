SELECT part_no, cm, move_date, posted_at, row_number() OVER card AS entry_no, received_qty, issued_qty,
       opening_qty + sum(received_qty - issued_qty) OVER card AS balance
FROM (SELECT part_no, cm, left(move_ymd, 6) AS ym, move_date, posted_at,
             coalesce(sum(qty) FILTER (ledger = 'RECEIPT'), 0) AS received_qty,
             coalesce(sum(qty) FILTER (ledger = 'ISSUE'), 0) AS issued_qty
      FROM dated_moves WHERE change IS NOT NULL GROUP BY ALL)
JOIN key_openings USING (part_no, cm, ym)
WHERE opening_qty IS NOT NULL
WINDOW card AS (PARTITION BY part_no, cm, ym ORDER BY move_date, posted_at)
