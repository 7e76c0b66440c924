WITH demand AS (
    SELECT model, due_date, qty, sum(qty) OVER (PARTITION BY model ORDER BY due_date) AS by_then
    FROM deliveries JOIN items USING (invoice_no, order_no) LEFT JOIN first_loads USING (invoice_no, order_no)
    WHERE due_date >= DATE '2024-03-01' AND qty > 0 AND model IS NOT NULL
      AND (first_loaded_at IS NULL OR first_loaded_at >= DATE '2024-03-21')
)
SELECT model, coalesce(known, 0) AS inventory, sum(qty) AS open_qty,
       sum(qty) - coalesce(known, 0) AS short_qty,
       min(due_date) FILTER (by_then > coalesce(known, 0)) AS first_short_date
FROM demand LEFT JOIN goods_today USING (model)
GROUP BY model, known HAVING short_qty > 0
