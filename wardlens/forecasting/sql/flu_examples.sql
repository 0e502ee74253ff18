-- Each region-day's flu patients beside the searches and temperature of a week earlier.
SELECT d.region_name, flu_patients AS flu, trend_cold_flu AS interest, region_temp_mean AS degrees
FROM (${region_days}) d
JOIN (${region_weather}) w ON w.region_name = d.region_name AND w.report_date = d.report_date - 7
JOIN (${daily_interest}) i ON i.report_date = d.report_date - 7
WHERE flu + interest + degrees IS NOT NULL
