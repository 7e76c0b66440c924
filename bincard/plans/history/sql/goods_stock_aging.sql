WITH arrivals AS (
    SELECT *, sum(qty) OVER (PARTITION BY model ORDER BY age) - qty AS newer
    FROM (SELECT model, DATE '2024-03-20' - moved_at::DATE AS age, sum(qty) AS qty
          FROM counted_pallets WHERE direction = 'IN' AND qty > 0 AND age >= 0 GROUP BY ALL)
),
assigned AS (
    SELECT model, factory, known AS inventory, age, greatest(least(qty, known - newer), 0) AS qty
    FROM products JOIN goods_today USING (model) LEFT JOIN arrivals USING (model) WHERE known > 0
)
SELECT model, factory, inventory, coalesce(sum(qty) FILTER (age <= 7), 0) AS age_0_7,
       coalesce(sum(qty) FILTER (age BETWEEN 8 AND 30), 0) AS age_8_30,
       coalesce(sum(qty) FILTER (age BETWEEN 31 AND 60), 0) AS age_31_60,
       coalesce(sum(qty) FILTER (age > 60), 0) AS age_over_60, inventory - sum(qty) AS untraced_qty
FROM assigned GROUP BY model, factory, inventory
