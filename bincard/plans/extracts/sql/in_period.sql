SELECT * FROM part_openings WHERE trim(ym, ' ') = '202403'
