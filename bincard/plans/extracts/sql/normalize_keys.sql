SELECT * REPLACE (trim(part_no, ' ') AS part_no, trim(cm, ' ') AS cm) FROM part_master
