SELECT * FROM stock_balance WHERE trim(company, ' ') = 'MAIN' AND trim(site, ' ') NOT IN ('HQ', 'DC')
