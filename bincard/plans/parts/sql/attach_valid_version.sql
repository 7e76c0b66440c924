SELECT part_no, cm, unit, start_ymd, end_ymd FROM listed LEFT JOIN valid_units USING (part_no)
