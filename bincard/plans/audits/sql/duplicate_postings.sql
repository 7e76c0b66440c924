SELECT slip_no, ledger, part_no, cm, warehouse, move_ymd, qty, reject_flag, count(*) AS copies,
       sum(qty) - qty AS surplus_qty, min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
FROM movements WHERE slip_no IS NOT NULL
GROUP BY slip_no, ledger, part_no, cm, warehouse, move_ymd, qty, reject_flag HAVING count(*) > 1
