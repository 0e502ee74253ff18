SELECT report_date, org_key, trust_code, region_name,
       max(metric_value) FILTER (metric_name = 'beds_open') AS beds_open,
       max(metric_value) FILTER (metric_name = 'beds_unavailable_non_covid')
           AS beds_unavailable_non_covid,
       max(metric_value) FILTER (metric_name = 'beds_occupied') AS beds_occupied,
       beds_occupied / nullif(beds_open, 0) AS occupancy_rate
FROM fact_daily
WHERE metric_name IN ('beds_open', 'beds_unavailable_non_covid', 'beds_occupied')
GROUP BY report_date, org_key, trust_code, region_name
