SELECT strftime(cal_date, '%Y%m%d')::BIGINT AS date_key, cal_date,
       year(cal_date)::INTEGER AS cal_year,
       month(cal_date)::INTEGER AS cal_month,
       weekofyear(cal_date)::INTEGER AS iso_week,
       dayname(cal_date) AS weekday_name,
       CASE
           WHEN cal_month IN (12, 1, 2) THEN 'Winter'
           WHEN cal_month IN (3, 4, 5) THEN 'Spring'
           WHEN cal_month IN (6, 7, 8) THEN 'Summer'
           ELSE 'Autumn'
       END AS season,
       weekday_name IN ('Saturday', 'Sunday') AS is_weekend
FROM (SELECT DISTINCT report_date AS cal_date FROM bed_extract)
