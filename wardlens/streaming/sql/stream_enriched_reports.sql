SELECT reports.*, trust_name, region_name, region_temp_mean AS temp_mean, trend_cold_flu
FROM (
    SELECT DISTINCT report_date, org_key, trust_code, metric_name, metric_value, reported_at
    FROM fact_daily
) reports
LEFT JOIN dim_org USING (org_key)
LEFT JOIN (${region_weather}) USING (report_date, region_name)
LEFT JOIN (${daily_interest}) USING (report_date)
