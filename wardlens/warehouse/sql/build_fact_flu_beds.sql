SELECT report_date, org_key, trust_code, region_name,
       max(metric_value) FILTER (metric_name = 'flu_beds_occupied') AS flu_beds_occupied,
       max(metric_value) FILTER (metric_name = 'flu_cc_beds_occupied') AS flu_cc_beds_occupied
FROM fact_daily
WHERE metric_name IN ('flu_beds_occupied', 'flu_cc_beds_occupied')
GROUP BY ALL
