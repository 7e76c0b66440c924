SELECT strftime(delivery_at, '%Y%m%d') AS delivery_ymd, model, pallet_type, sum(COLUMNS('qty$'))
FROM items JOIN headers USING (invoice_no, order_no)
WHERE confirm_flag = 'F' AND interface_flag = 'F' AND company = 'MAIN'
    AND strftime(delivery_at, '%Y%m') = '202403'
GROUP BY ALL
