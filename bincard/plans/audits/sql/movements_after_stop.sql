WITH states AS (
    SELECT part_no, cm,
           CASE WHEN bool_or(status_code = '1') THEN 'OBSOLETE' WHEN bool_or(status_code = '2')
               THEN 'DEAD STOCK'
                WHEN bool_or(status_code = '3' AND stop_ymd <> '') THEN 'NOT USE' END AS state,
           CASE WHEN state = 'NOT USE'
               THEN min(stop_ymd) FILTER (status_code = '3' AND stop_ymd <> '') END AS stop
    FROM master GROUP BY part_no, cm
)
SELECT part_no, cm, ledger, state, stop AS stop_ymd, count(*) AS row_count, sum(qty) AS qty,
       max(move_date) AS last_move_date
FROM dated_moves JOIN states USING (part_no, cm)
WHERE state IN ('OBSOLETE', 'DEAD STOCK') OR move_ymd >= stop
GROUP BY ALL
