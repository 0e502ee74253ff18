SELECT org_key, service_key, metric_name, trust_code, region_name, service_name, service_category,
       count(*) AS days_reported,
       avg(figure) AS mean_value,
       max(figure) AS peak_value,
       first(report_date ORDER BY figure DESC, report_date) AS peak_date
FROM (
    SELECT report_date, org_key, service_key, metric_name, max(metric_value) AS figure
    FROM fact_daily
    GROUP BY ALL
)
JOIN dim_org USING (org_key)
JOIN dim_service USING (service_key)
WHERE figure IS NOT NULL
GROUP BY ALL
