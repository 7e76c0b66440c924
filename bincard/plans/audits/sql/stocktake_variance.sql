WITH counts AS (
    SELECT ym, warehouse,
           CASE WHEN regexp_full_match(replace(count_text, ',', ''), '[+-]?[0-9]{1,14}(\.[0-9]{1,4})?')
                THEN try_cast(replace(count_text, ',', '') AS DECIMAL(28, 4)) - opening_qty END AS gap
    FROM openings WHERE book = 'WAREHOUSE' AND count_text IS NOT NULL AND opening_qty IS NOT NULL
)
SELECT ym, warehouse, count(gap) AS counted_rows, count(*) - count(gap) AS unreadable_rows,
       count(*) FILTER (gap = 0) AS matching_rows, coalesce(sum(gap) FILTER (gap > 0), 0) AS surplus_qty,
       coalesce(-sum(gap) FILTER (gap < 0), 0) AS shortage_qty,
       matching_rows / nullif(counted_rows, 0) AS accuracy
FROM counts GROUP BY ym, warehouse
