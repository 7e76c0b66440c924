SELECT *, 'MAIN' AS company, DATE '2024-03-20' AS run_date, TIMESTAMP '2024-03-20 06:00:00' AS copied_at
FROM models
