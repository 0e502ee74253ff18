SELECT table_name,
       count(report_date) AS total_records,
       count(DISTINCT report_date) AS distinct_dates,
       min(report_date) AS min_date,
       max(report_date) AS max_date,
       count(DISTINCT trust_code) AS distinct_trusts,
       count(DISTINCT region_name) AS distinct_regions,
       CASE
           WHEN table_name = 'fact_ga_beds' THEN 4
           WHEN table_name IN ('fact_cc_adult', 'fact_flu_beds') THEN 2
           ELSE count(DISTINCT metric_name)
       END AS distinct_metrics,
       count(DISTINCT city) AS distinct_cities,
       count(DISTINCT keyword) AS distinct_keywords
FROM (${fact_names} UNION ALL SELECT unnest(['weather', 'trends']))
LEFT JOIN (
    SELECT * FROM (${all_facts})
    UNION ALL BY NAME
    SELECT 'weather' AS table_name, obs_date AS report_date, city FROM weather
    UNION ALL BY NAME
    SELECT 'trends' AS table_name, week_start AS report_date, keyword FROM trends
) USING (table_name)
GROUP BY table_name
