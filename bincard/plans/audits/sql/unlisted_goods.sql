SELECT model, known AS inventory,
       CASE WHEN NOT EXISTS (FROM model_master m WHERE m.model = g.model) THEN 'not_in_master'
            WHEN NOT EXISTS (FROM model_master m WHERE m.model = g.model AND status = 'ACTIVE')
                THEN 'not_active'
            ELSE 'not_a_product' END AS reason
FROM goods_today g ANTI JOIN products USING (model)
WHERE model IS NOT NULL AND known <> 0
