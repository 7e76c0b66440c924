-- The columns of part_demand_forecast that are not learned.
SELECT part_no, cm,
       coalesce(sum(qty) FILTER (move_ymd BETWEEN '20240304' AND '20240317'), 0) AS naive_qty,
       coalesce(sum(qty) FILTER (move_ymd > '20240317'), 0) AS actual_qty
FROM usage GROUP BY ALL HAVING min(move_ymd) <= '20240317'
