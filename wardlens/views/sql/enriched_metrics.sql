SELECT f.report_date, o.trust_code, o.trust_name, o.region_name, metric_name, metric_value,
       temp_mean, rain_sum, wind_speed_max, trend_ae_wait, trend_cold_flu, trend_fever
FROM fact_daily f
LEFT JOIN (SELECT * FROM dim_org LEFT JOIN region_city USING (region_name)) o USING (org_key)
LEFT JOIN weather ON weather.city = o.city AND obs_date = f.report_date
LEFT JOIN (${expand_weekly_to_daily}) ON cal_date = f.report_date
