SELECT * FROM delivery_headers WHERE starts_with(trim(invoice_no, ' '), 'E')
