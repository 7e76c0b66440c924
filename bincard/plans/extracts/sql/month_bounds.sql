SELECT ym, book, count(*) AS row_count,
       CASE WHEN regexp_full_match(ym, '[0-9]{6}') AND ym >= '0001'
           THEN try_strptime(ym, '%Y%m')::DATE END AS month_start,
       last_day(month_start) AS month_end, day(month_end)::INT AS days_in_month
FROM openings GROUP BY ym, book
