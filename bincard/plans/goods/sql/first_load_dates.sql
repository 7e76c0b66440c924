SELECT invoice_no, order_no, strftime(min(loaded_at), '%Y%m%d') AS load_ymd
FROM loads WHERE strftime(loaded_at, '%Y%m') = '202403' GROUP BY ALL
