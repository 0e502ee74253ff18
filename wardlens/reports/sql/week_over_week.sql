SELECT *,
       total_weekly_occupied - prev_week_occupied AS wow_change_occupied,
       if(prev_week_occupied > 0, 100 * wow_change_occupied / prev_week_occupied, 0)
           AS wow_pct_change,
       100 * (avg_weekly_occupancy - prev_week_occupancy) AS occupancy_change_points
FROM (
    SELECT year, week_num,
           min(report_date) AS week_start_date,
           sum(region_beds_occupied) AS total_weekly_occupied,
           avg(region_occupancy_rate) AS avg_weekly_occupancy,
           lag(total_weekly_occupied) OVER weeks AS prev_week_occupied,
           lag(avg_weekly_occupancy) OVER weeks AS prev_week_occupancy
    FROM (${region_days})
    JOIN (${reporting_weeks}) USING (report_date)
    GROUP BY year, week_num
    WINDOW weeks AS (ORDER BY year, week_num)
)
