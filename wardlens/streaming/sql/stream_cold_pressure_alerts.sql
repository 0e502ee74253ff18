SELECT report_date, org_key, trust_code, region_name, city,
       ga_occupancy_rate AS occupancy_rate,
       region_temp_mean AS temp_mean
FROM (${trust_days})
JOIN (${region_weather}) USING (report_date, region_name)
WHERE ga_occupancy_rate > 0.92 AND region_temp_mean < 5
