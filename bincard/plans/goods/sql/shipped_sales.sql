SELECT invoice_no, order_no, load_ymd, model, sum(picked_qty) AS picked_qty
FROM (SELECT DISTINCT ON (invoice_no, order_no) invoice_no, order_no,
             strftime(loaded_at, '%Y%m%d') AS load_ymd
      FROM loads WHERE date_trunc('month', loaded_at) = DATE '2024-03-01' ORDER BY loaded_at)
LEFT JOIN details USING (invoice_no, order_no)
GROUP BY ALL
