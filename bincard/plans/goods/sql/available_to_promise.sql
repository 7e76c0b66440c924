WITH demand AS (
    SELECT model, due_date, sum(qty) AS demand_qty
    FROM deliveries JOIN items USING (invoice_no, order_no) LEFT JOIN first_loads USING (invoice_no, order_no)
    WHERE due_date >= DATE '2024-03-01' AND qty > 0
      AND (first_loaded_at IS NULL OR first_loaded_at >= DATE '2024-03-21')
    GROUP BY ALL
)
SELECT model, coalesce(known, 0) AS inventory,
       coalesce(sum(demand_qty) FILTER (due_date <= DATE '2024-03-20'), 0) AS due_qty,
       coalesce(sum(demand_qty) FILTER (due_date > DATE '2024-03-20'), 0) AS upcoming_qty,
       greatest(inventory - due_qty - upcoming_qty, 0) AS available_qty
FROM products LEFT JOIN goods_today USING (model) LEFT JOIN demand USING (model)
GROUP BY model, known
