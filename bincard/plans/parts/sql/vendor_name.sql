SELECT division, vendor_code, part_no, ratio, vendor_names.vendor_abbr
FROM shares LEFT JOIN vendor_names USING (division, vendor_code)
WHERE ratio IS NOT NULL AND vendor_code IS NOT NULL AND start_ymd <= '20240320' AND '20240320' < end_ymd
