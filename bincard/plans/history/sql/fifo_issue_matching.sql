WITH entries AS (
    SELECT part_no, cm, ledger, move_date, sum(qty) AS qty FROM dated_moves
    WHERE qty > 0 AND move_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' GROUP BY ALL
    UNION ALL
    SELECT part_no, cm, 'RECEIPT', DATE '2023-12-31', opening_qty FROM key_openings
    WHERE ym = '202401' AND opening_qty > 0
    UNION ALL
    SELECT DISTINCT part_no, cm, 'RECEIPT', NULL, 1e30::DECIMAL(38, 4) FROM usage
),
spans AS (SELECT *, sum(qty) OVER (PARTITION BY part_no, cm, ledger ORDER BY move_date NULLS LAST) AS upto
          FROM entries)
SELECT * FROM (
    SELECT part_no, cm, i.move_date AS issue_date, r.move_date AS receipt_date,
           least(i.upto, r.upto) - greatest(i.upto - i.qty, r.upto - r.qty) AS qty
    FROM spans i JOIN spans r USING (part_no, cm) WHERE i.ledger = 'ISSUE' AND r.ledger = 'RECEIPT'
) WHERE qty > 0
