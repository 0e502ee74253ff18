SELECT region_name, season, cal_month, weekday_name, is_weekend,
       count(*) AS trust_days,
       sum(ga_beds_occupied) / sum(ga_beds_open) AS occupancy_rate,
       avg(is_high_pressure_event) AS high_pressure_share
FROM (${usable_trust_days})
JOIN dim_date ON cal_date = report_date
GROUP BY ALL
