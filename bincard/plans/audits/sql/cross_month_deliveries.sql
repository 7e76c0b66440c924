SELECT spans.*, coalesce(picked, 0) AS picked_qty, coalesce(picked, 0) * (month_count - 1) AS overcounted_qty
FROM (SELECT invoice_no, order_no, count(DISTINCT strftime(loaded_at, '%Y%m'))::INT AS month_count,
             min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
      FROM timed_loads GROUP BY ALL) spans
LEFT JOIN (SELECT invoice_no, order_no, sum(picked_qty) AS picked FROM details GROUP BY ALL)
    USING (invoice_no, order_no)
WHERE month_count > 1
