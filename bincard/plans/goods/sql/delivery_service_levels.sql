SELECT date_trunc('week', due_date)::DATE AS week_start,
       CASE WHEN starts_with(invoice_no, 'E') THEN 'export' ELSE 'other' END AS channel,
       count(*) AS deliveries, count(*) FILTER (first_loaded_at::DATE <= due_date) AS on_time,
       count(*) FILTER (short_lines = 0) AS in_full,
       count(*) FILTER (short_lines = 0 AND first_loaded_at::DATE <= due_date) AS on_time_in_full,
       coalesce(sum(ordered), 0) AS ordered_qty, coalesce(sum(allocated), 0) AS allocated_qty,
       coalesce(sum(picked), 0) AS picked_qty, coalesce(sum(picked), 0) / nullif(sum(ordered), 0) AS fill_rate
FROM deliveries
LEFT JOIN first_loads USING (invoice_no, order_no)
LEFT JOIN (SELECT invoice_no, order_no, sum(qty) AS ordered, sum(allocated_qty) AS allocated,
                  sum(picked_qty) AS picked,
                  count(*) FILTER (coalesce(picked_qty, 0) < coalesce(qty, 0)) AS short_lines
           FROM items GROUP BY ALL) USING (invoice_no, order_no)
GROUP BY 1, 2
