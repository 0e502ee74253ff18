SELECT report_date,
       sum(ga_beds_open) AS system_total_beds,
       sum(ga_beds_occupied) AS system_occupied_beds,
       system_occupied_beds / nullif(system_total_beds, 0) AS system_occupancy_rate,
       count(*) FILTER (ga_occupancy_rate > 0.85) AS trusts_under_pressure,
       count(DISTINCT trust_code) AS total_trusts_reporting,
       sum(cc_beds_occupied) AS cc_patients,
       sum(flu_beds_occupied) AS flu_patients,
       avg(region_temp_mean) AS avg_temperature_c,
       max(trend_cold_flu) AS flu_search_trend
FROM (${capacity_features})
GROUP BY report_date
