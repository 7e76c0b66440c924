SELECT * FROM part_snapshots WHERE stock_date BETWEEN DATE '2024-02-26' AND DATE '2024-03-20'
