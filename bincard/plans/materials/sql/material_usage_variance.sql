WITH outputs AS (
    SELECT {'name': model, 'cm': NULL::VARCHAR} AS item, moved_at::DATE AS day, qty AS made
    FROM counted_pallets WHERE direction = 'IN' AND qty > 0
    UNION ALL
    SELECT {'name': part_no, 'cm': cm}, move_date, qty FROM dated_moves WHERE ledger = 'RECEIPT' AND qty > 0
)
SELECT ym, part_no, cm, coalesce(expected, 0) AS expected_qty, coalesce(issued, 0) AS issued_qty,
       issued_qty - expected_qty AS variance_qty
FROM (
    SELECT ym, component.name AS part_no, component.cm AS cm, round(sum(qty::DECIMAL(30, 4) * made), 4) AS expected
    FROM outputs JOIN days USING (day) JOIN bill USING (item)
    WHERE start_ymd <= ymd AND ymd < end_ymd GROUP BY ALL
)
FULL JOIN (
    SELECT ym, part_no, cm, sum(qty) AS issued FROM dated_moves JOIN days ON day = move_date
    WHERE ledger = 'ISSUE' GROUP BY ALL
) USING (ym, part_no, cm)
