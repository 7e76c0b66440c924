SELECT pattern_no, part_no, cm, ledger, count(*) AS row_count, sum(qty) AS qty
FROM movements
JOIN (VALUES (1, '%', '%'), (2, 'HK%', 'A'),
      (3, '%7-_', '_')) AS patterns(pattern_no, part_pattern, cm_pattern)
    ON part_no LIKE part_pattern AND cm LIKE cm_pattern
WHERE part_no <> '' GROUP BY ALL
