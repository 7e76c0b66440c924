WITH weekly AS (
    SELECT model, (first_loaded_at::DATE - DATE '2024-01-01') // 7 AS week, sum(picked_qty) AS qty
    FROM details JOIN first_loads USING (invoice_no, order_no)
    WHERE picked_qty > 0 AND model IS NOT NULL AND first_loaded_at::DATE BETWEEN DATE '2024-01-01'
        AND DATE '2024-03-31'
    GROUP BY ALL
),
series AS (
    SELECT model, week, coalesce(qty, 0) AS qty
    FROM (SELECT model, unnest(range(13)) AS week FROM (SELECT DISTINCT model FROM weekly))
    LEFT JOIN weekly USING (model, week)
)
SELECT model, sum(qty) AS shipped_qty, regr_slope(qty, week) AS slope, regr_intercept(qty, week) AS intercept,
       CASE WHEN min(qty) < max(qty) THEN regr_r2(qty, week) END AS r_squared,
       greatest(intercept + 13 * slope, 0) AS next_week_qty
FROM series GROUP BY model
