-- Each pass works out all requirements from the shortages of the pass before; the deepest level ends it.
WITH RECURSIVE demand AS (
    SELECT {'name': model, 'cm': NULL::VARCHAR} AS item, due_date, qty
    FROM items JOIN deliveries USING (invoice_no, order_no)
    ANTI JOIN (FROM first_loads WHERE first_loaded_at < TIMESTAMP '2024-03-21') USING (invoice_no, order_no)
    WHERE qty > 0 AND model IS NOT NULL AND due_date >= DATE '2024-03-01'
),
stock AS (
    SELECT {'name': model, 'cm': NULL::VARCHAR} AS item, known AS held FROM goods_today
    UNION ALL SELECT {'name': part_no, 'cm': cm}, balance FROM stock_today
),
passes AS (
    SELECT 0 AS pass, item, day, sum(qty) AS required
    FROM demand JOIN (SELECT DISTINCT due_date AS day FROM demand) ON due_date <= day GROUP BY ALL
    UNION ALL
    SELECT pass + 1, component, day,
           sum(if(qty IS NULL, required, ceil(greatest(required - greatest(held, 0), 0) * qty * 10000) * 0.0001))
    FROM passes LEFT JOIN stock USING (item)
    JOIN (SELECT item, component, qty FROM sound_bill UNION ALL SELECT DISTINCT item, item, NULL FROM demand)
        USING (item)
    WHERE pass < (SELECT max(level) FROM bill_paths) GROUP BY ALL
)
SELECT item.name AS part_no, item.cm AS cm, max(required) AS required_qty, greatest(held, 0) AS stock_qty,
       max(required - greatest(held, 0)) AS short_qty, min(day) AS first_short_date
FROM passes LEFT JOIN stock USING (item)
WHERE item.cm IS NOT NULL AND required > greatest(held, 0) GROUP BY ALL
