SELECT move_ymd, count(*) AS row_count, move_date, strftime(move_date, '%Y-%m-%d') AS iso_day,
       strftime(move_date, '%Y%m') AS ym, strftime(move_date, '%Y%m%d')::INT AS day_key,
       date_trunc('month', move_date)::DATE AS month_start, last_day(move_date) AS month_end,
       day(last_day(move_date))::INT AS days_in_month
FROM movements GROUP BY move_ymd, move_date
