SELECT model_code, model, left(model_type, 3) AS factory FROM product_rows ORDER BY model NULLS FIRST
