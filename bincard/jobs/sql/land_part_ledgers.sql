SELECT ledger, outcome, CASE WHEN outcome = 'loaded' THEN move_date END AS move_date, count(*) AS row_count,
       coalesce(sum(qty), 0) AS qty
FROM (SELECT *, CASE WHEN part_no IS NULL OR part_no = '' THEN 'no_part' WHEN cm IS NULL THEN 'no_cm'
                     WHEN move_date IS NULL THEN 'bad_date' WHEN qty IS NULL THEN 'no_qty'
                         ELSE 'loaded' END AS outcome
      FROM movements)
GROUP BY 1, 2, 3
