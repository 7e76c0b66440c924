WITH issues AS (
    SELECT part_no, cm, sum(qty) AS size,
           move_date - lag(move_date, 1, DATE '2023-12-31') OVER in_order AS gap,
           CASE WHEN row_number() OVER in_order = 1 THEN 1 ELSE 0.1 END
               * pow(0.9, count(*) OVER (PARTITION BY part_no, cm) - row_number() OVER in_order) AS weight
    FROM usage GROUP BY part_no, cm, move_date
    WINDOW in_order AS (PARTITION BY part_no, cm ORDER BY move_date)
)
SELECT part_no, cm, count(*)::INT AS demand_days, sum(size * weight) AS smoothed_size,
       sum(gap * weight) AS smoothed_gap,
       smoothed_size / smoothed_gap AS daily_rate
FROM issues GROUP BY part_no, cm
