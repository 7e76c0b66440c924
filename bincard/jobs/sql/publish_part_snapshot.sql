SELECT * FROM part_snapshots WHERE stock_date = DATE '2024-03-20'
