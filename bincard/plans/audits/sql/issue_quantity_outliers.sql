WITH issues AS (SELECT * FROM keyed_moves WHERE ledger = 'ISSUE' AND qty > 0),
medians AS (
    SELECT part_no, cm, list(qty ORDER BY qty)[(count(*) + 1) // 2]::DECIMAL(28, 4) AS median_qty
    FROM issues GROUP BY ALL HAVING count(*) >= 10
),
spreads AS (
    SELECT part_no, cm, median_qty, list_sort(list(abs(qty - median_qty)))[(count(*) + 1) // 2] AS spread_qty
    FROM issues JOIN medians USING (part_no, cm) GROUP BY ALL
)
SELECT slip_no, part_no, cm, move_ymd, qty, median_qty, spread_qty
FROM issues JOIN spreads USING (part_no, cm)
WHERE qty > 5 * median_qty AND qty > median_qty + 10 * spread_qty
