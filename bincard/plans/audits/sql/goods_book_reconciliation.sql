WITH entries AS (
    SELECT ym, model, in_qty, out_qty FROM site_book
    UNION ALL BY NAME
    SELECT strftime(moved_at, '%Y%m') AS ym, model, CASE direction WHEN 'IN' THEN qty END AS came,
           CASE direction WHEN 'OUT' THEN qty END AS went
    FROM counted_pallets
    UNION ALL BY NAME
    SELECT ym, model, picked_qty AS went FROM shipments
)
SELECT ym, model, coalesce(sum(in_qty), 0) AS book_in, coalesce(sum(came), 0) AS ledger_in,
       book_in - ledger_in AS in_gap,
       coalesce(sum(out_qty), 0) AS book_out, coalesce(sum(went), 0) AS ledger_out,
       book_out - ledger_out AS out_gap
FROM entries WHERE ym IN ('202401', '202402', '202403') AND model IS NOT NULL
GROUP BY ym, model HAVING in_gap <> 0 OR out_gap <> 0
