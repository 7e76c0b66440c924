SELECT *, (SELECT coalesce(sum(qty), 0) FROM items
           WHERE items.model = product_rows.model AND invoice_no IS NOT NULL AND order_no IS NOT NULL) AS qty
FROM product_rows
