SELECT invoice_no, strftime(headers.updated_at, '%Y%m%d') AS updated_ymd, model, sum(picked_qty) AS picked_qty
FROM items JOIN headers USING (invoice_no, order_no)
WHERE confirm_flag = 'F' AND interface_flag IN ('F', 'U') AND strftime(items.updated_at, '%Y%m') = '202403'
  AND company = 'MAIN' AND strftime(delivery_at, '%Y%m') = '202403' AND starts_with(invoice_no, 'E')
GROUP BY ALL
