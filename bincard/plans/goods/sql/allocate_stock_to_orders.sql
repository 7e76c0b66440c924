WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY due_at, invoice_no, order_no) AS turn
    FROM (SELECT invoice_no, order_no, model, due_at, sum(qty) AS demand_qty
          FROM deliveries JOIN items USING (invoice_no, order_no)
          WHERE strftime(due_at, '%Y%m') = '202403' AND qty > 0 AND model IS NOT NULL GROUP BY ALL)
),
served AS (
    SELECT model, 0::BIGINT AS turn, false AS reserved, coalesce(sum(opening_qty), 0) AS left_qty
    FROM (SELECT DISTINCT model FROM queue)
    LEFT JOIN (SELECT * FROM site_book WHERE ym = '202403') USING (model)
    GROUP BY model
    UNION ALL
    SELECT q.model, q.turn, demand_qty <= left_qty,
           left_qty - CASE WHEN demand_qty <= left_qty THEN demand_qty ELSE 0 END
    FROM served s JOIN queue q ON q.model = s.model AND q.turn = s.turn + 1
)
SELECT invoice_no, order_no, model, due_at, demand_qty, reserved, left_qty
FROM queue JOIN served USING (model, turn)
