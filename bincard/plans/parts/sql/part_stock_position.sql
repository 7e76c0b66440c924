SELECT '20240320' AS run_ymd, part_no, cm,
       CASE WHEN status_code = '1' THEN 'OBSOLETE'
            WHEN status_code = '2' THEN 'DEAD STOCK'
            WHEN status_code = '3' AND stop_ymd <> '' AND stop_ymd <= '20240320' THEN 'NOT USE ' || stop_ymd
            ELSE ' ' END AS part_status,
       opening_qty, coalesce(received, 0) AS received_qty, coalesce(issued, 0) AS issued_qty,
       opening_qty + received_qty - issued_qty AS balance,
       coalesce(reject_opening, 0) + coalesce(rejects_in, 0) - coalesce(rejects_out, 0) AS reject_qty,
       warehouse_columns.* EXCLUDE (part_no, cm), unit, description, vendor_code, vendor_abbr,
       COLUMNS('^loc[1-8]$')
FROM listed
LEFT JOIN month_totals USING (part_no, cm)
LEFT JOIN rejects USING (part_no, cm)
LEFT JOIN warehouse_columns USING (part_no, cm)
LEFT JOIN master USING (part_no, cm)
LEFT JOIN valid_units USING (part_no)
LEFT JOIN main_vendors USING (division, part_no)
LEFT JOIN vendor_names USING (division, vendor_code)
