WITH kept AS (
    SELECT * FROM shares
    WHERE division IS NOT NULL AND part_no IS NOT NULL AND vendor_code IS NOT NULL AND ratio IS NOT NULL
      AND start_ymd < end_ymd
),
stretches AS (
    SELECT *, lead(from_ymd) OVER (PARTITION BY division, part_no ORDER BY from_ymd) AS to_ymd
    FROM (SELECT DISTINCT division, part_no, unnest([start_ymd, end_ymd]) AS from_ymd FROM kept)
)
SELECT s.division, s.part_no, from_ymd, to_ymd, coalesce(sum(ratio), 0) AS total_ratio,
       count(DISTINCT vendor_code) AS vendor_count
FROM stretches s
LEFT JOIN kept k ON k.division = s.division AND k.part_no = s.part_no AND start_ymd <= from_ymd
    AND from_ymd < end_ymd
WHERE to_ymd IS NOT NULL
GROUP BY ALL HAVING total_ratio <> 100
