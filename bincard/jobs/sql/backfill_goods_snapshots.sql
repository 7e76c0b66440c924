SELECT * FROM goods_snapshots WHERE ymd <= '20240320'
