SELECT invoice_no, order_no, due_at, model, sum(picked_qty) AS picked_qty
FROM deliveries LEFT JOIN details USING (invoice_no, order_no) GROUP BY ALL
