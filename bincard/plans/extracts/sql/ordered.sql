SELECT * FROM delivery_loads ORDER BY loaded_at NULLS FIRST
