SELECT part_no, cm, stop_ymd,
       CASE WHEN regexp_full_match(stop_ymd, '[0-9]{8}') AND stop_ymd >= '0001'
            THEN try_strptime(stop_ymd, '%Y%m%d')::DATE END AS stop_date,
       strftime(stop_date, '%Y-%m-%d') AS iso_day, strftime(stop_date, '%Y%m') AS ym,
       strftime(stop_date, '%Y%m%d')::INT AS day_key
FROM master
