SELECT d.report_date, d.region_name, region_temp_mean, region_rain_sum, trend_ae_wait,
       trend_cold_flu
FROM (SELECT DISTINCT report_date, region_name FROM (${trust_days})) d
LEFT JOIN (${region_weather}) w USING (report_date, region_name)
LEFT JOIN dim_date c ON c.cal_date = d.report_date AND d.region_name IS NOT NULL
LEFT JOIN (${daily_interest}) i ON i.report_date = c.cal_date
