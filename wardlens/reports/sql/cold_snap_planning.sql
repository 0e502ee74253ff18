SELECT region_name, min(report_date) AS start_date, max(report_date) AS end_date,
       count(*) AS snap_days,
       min(region_temp_mean) AS lowest_temp_c,
       start_date - 5 AS planning_date
FROM (
    SELECT *,
           report_date - row_number() OVER (PARTITION BY region_name ORDER BY report_date)::INTEGER
               AS snap
    FROM (${region_weather})
    WHERE region_temp_mean < 5
)
GROUP BY region_name, snap
