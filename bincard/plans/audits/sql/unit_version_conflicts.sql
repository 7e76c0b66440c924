SELECT *, CASE WHEN start_ymd < covered_to THEN 'overlap' WHEN start_ymd > covered_to THEN 'gap'
               WHEN versions > 1 THEN 'repeat' END AS finding
FROM (SELECT part_no, start_ymd, end_ymd, count(*) AS versions,
             max(end_ymd) OVER (PARTITION BY part_no ORDER BY start_ymd, end_ymd
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
      FROM units WHERE part_no IS NOT NULL AND version_flag <> '2' AND start_ymd < end_ymd
      GROUP BY part_no, start_ymd, end_ymd)
WHERE finding IS NOT NULL
