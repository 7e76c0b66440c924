-- The columns of part_usage_segments that are not learned.
SELECT part_no, cm, ln(sum(qty)) AS log_qty, ln(count(DISTINCT move_date)) AS log_days,
       sum(qty::DOUBLE * (move_date - DATE '2024-01-01')) / sum(qty) AS mean_day
FROM usage GROUP BY ALL
