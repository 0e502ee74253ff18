SELECT report_date, org_key, trust_code, region_name,
       max(metric_value) FILTER (metric_name = 'cc_adult_beds_open') AS cc_adult_beds_open,
       max(metric_value) FILTER (metric_name = 'cc_adult_beds_occupied') AS cc_adult_beds_occupied
FROM fact_daily
WHERE metric_name IN ('cc_adult_beds_open', 'cc_adult_beds_occupied')
GROUP BY ALL
