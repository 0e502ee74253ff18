-- The reporting week of each date, found by counting the Sundays after 1 January.
SELECT report_date,
       year(report_date)::INTEGER AS year,
       (1 + len(list_filter(
           range(dayofyear(report_date) - 1),
           lambda back: dayname(report_date - back::INTEGER) = 'Sunday'
       )))::INTEGER AS week_num
FROM (SELECT DISTINCT report_date FROM fact_daily)
