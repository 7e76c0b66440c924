SELECT ym, factory,
       row_number() OVER (PARTITION BY ym, factory ORDER BY shipped_qty DESC, model)::INT AS place,
       model, shipped_qty, shipped_qty / sum(shipped_qty) OVER (PARTITION BY ym, factory) AS factory_share
FROM (SELECT ym, factory, model, sum(picked_qty) AS shipped_qty FROM shipments JOIN products USING (model)
      GROUP BY ALL)
WHERE shipped_qty > 0
QUALIFY place <= 10
