SELECT CASE grouping(division, vendor_code) WHEN 0 THEN 'vendor' WHEN 1 THEN 'division'
    ELSE 'all' END AS level,
       division, vendor_code, count(*) AS key_count, count(*) FILTER (balance <= 0) AS out_count,
       sum(balance) AS stock_qty
FROM stock_today LEFT JOIN main_vendors USING (division, part_no)
GROUP BY ROLLUP (division, vendor_code) HAVING count(*) > 0
