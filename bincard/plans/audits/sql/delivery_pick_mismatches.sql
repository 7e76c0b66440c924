SELECT invoice_no, order_no, model, sum(coalesce(picked_qty, 0)) FILTER (book = 'ITEM') AS item_qty,
       sum(coalesce(picked_qty, 0)) FILTER (book = 'DETAIL') AS detail_qty,
       CASE WHEN item_qty <> detail_qty THEN 'differs' WHEN item_qty IS NULL THEN 'detail_only'
           ELSE 'item_only' END AS finding
FROM lines JOIN first_loads USING (invoice_no, order_no)
GROUP BY invoice_no, order_no, model HAVING item_qty IS DISTINCT FROM detail_qty
