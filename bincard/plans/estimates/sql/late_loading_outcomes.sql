-- The columns of late_loading_risk that are not learned.
SELECT invoice_no, order_no, due_date, coalesce(first_loaded_at::DATE > due_date, true) AS was_late
FROM deliveries LEFT JOIN first_loads USING (invoice_no, order_no)
WHERE strftime(due_date, '%Y%m') = '202403'
