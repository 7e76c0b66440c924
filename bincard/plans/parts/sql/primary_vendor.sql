SELECT part_no, cm, division, vendor_code, vendor_abbr
FROM listed LEFT JOIN main_vendors USING (division, part_no)
LEFT JOIN vendor_names USING (division, vendor_code)
