SELECT DISTINCT part_no, cm, warehouse FROM movements
