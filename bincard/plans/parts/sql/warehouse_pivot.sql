SELECT * FROM warehouse_columns
