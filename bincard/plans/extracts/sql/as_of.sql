SELECT * FROM delivery_loads WHERE loaded_at::DATE <= DATE '2024-03-20'
