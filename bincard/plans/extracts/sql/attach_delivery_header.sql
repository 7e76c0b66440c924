SELECT invoice_no, order_no, model, qty, delivery_date, updated_date, headers
FROM items
JOIN (SELECT invoice_no, order_no, delivery_at::DATE AS delivery_date, updated_at::DATE AS updated_date,
             count(*) AS headers
      FROM headers WHERE company = 'MAIN' AND strftime(delivery_at, '%Y%m') = '202403' GROUP BY ALL)
    USING (invoice_no, order_no)
