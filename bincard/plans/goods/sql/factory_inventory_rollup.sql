SELECT CASE grouping(factory, model_type) WHEN 0 THEN 'type' WHEN 1 THEN 'factory' ELSE 'all' END AS level,
       factory, model_type, count(*) AS model_count, count(*) FILTER (known < 0) AS negative_count,
       coalesce(sum(known), 0) AS inventory
FROM products LEFT JOIN goods_today USING (model)
GROUP BY ROLLUP (factory, model_type) HAVING count(*) > 0
