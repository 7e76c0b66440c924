WITH keyed AS (
    SELECT 'part_openings' AS source_table, [ym, part_no, cm] AS key FROM openings WHERE book = 'TOTAL'
    UNION ALL SELECT 'part_master', [part_no, cm] FROM master
    UNION ALL SELECT 'part_units', [part_no, start_ymd] FROM units
    UNION ALL SELECT 'supplier_shares', [part_no, division, vendor_code, start_ymd] FROM shares
    UNION ALL SELECT 'models', [model] FROM model_master
    UNION ALL SELECT 'stock_balance', [company, ym, site, model] FROM goods_book
    UNION ALL SELECT 'delivery_headers', [company, invoice_no, order_no] FROM headers
    UNION ALL SELECT 'transfers', [transfer_no] FROM site_moves
),
counted AS (SELECT source_table, list_count(key) = len(key) AS complete, count(*) AS n FROM keyed
            GROUP BY source_table, key)
SELECT source_table, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (complete) AS distinct_keys,
       count(*) FILTER (complete AND n > 1) AS repeated_keys,
       coalesce(max(n) FILTER (complete), 0) AS most_rows
FROM (SELECT unnest(['part_openings', 'part_master', 'part_units', 'supplier_shares', 'models',
                     'stock_balance',
                     'delivery_headers', 'transfers']) AS source_table)
LEFT JOIN counted USING (source_table)
GROUP BY source_table
