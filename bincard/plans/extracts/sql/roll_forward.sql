SELECT *, opening_qty::DECIMAL(28, 4) + coalesce(in_qty, 0) - coalesce(out_qty, 0) AS computed_qty
FROM stock_balance
