SELECT *,
       rank() OVER (week ORDER BY round(avg_weekly_occupancy, 12) DESC NULLS LAST)::INTEGER
           AS pressure_rank,
       dense_rank() OVER (week ORDER BY total_high_pressure_days DESC)::INTEGER
           AS high_pressure_days_rank
FROM (
    SELECT year, week_num, region_name,
           avg(region_occupancy_rate) AS avg_weekly_occupancy,
           sum(count_trusts_high_pressure)::BIGINT AS total_high_pressure_days
    FROM (${region_days})
    JOIN (${reporting_weeks}) USING (report_date)
    GROUP BY ALL
)
WINDOW week AS (PARTITION BY year, week_num)
