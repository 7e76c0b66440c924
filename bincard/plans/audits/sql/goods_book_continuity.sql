WITH accounts AS (
    SELECT ym, site, model, coalesce(sum(COLUMNS('_qty$')), 0)
    FROM goods_book WHERE company = 'MAIN' AND site IS NOT NULL AND model IS NOT NULL GROUP BY ALL
),
carried AS (
    SELECT CASE ym WHEN '202402' THEN '202401' ELSE '202402' END AS ym, site, model, opening_qty AS next_qty
    FROM accounts WHERE accounts.ym IN ('202402', '202403')
),
compared AS (
    SELECT ym, site, model, coalesce(COLUMNS('_qty$'), 0)
    FROM (FROM accounts WHERE ym IN ('202401', '202402')) FULL JOIN carried USING (ym, site, model)
)
SELECT ym, site, model, closing_qty, closing_qty - (opening_qty + in_qty - out_qty) AS closing_gap,
       next_qty - closing_qty AS carry_gap
FROM compared WHERE closing_gap <> 0 OR carry_gap <> 0
