SELECT cal_date, weeks.*
FROM (${pivot_trends}) weeks
JOIN dim_date ON cal_date BETWEEN week_start AND week_start + 6
