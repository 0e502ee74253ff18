SELECT file_name, report_date, trust_code, trust_name, region_name, service_name, service_category,
       metric_name, metric_value, published_at AS reported_at
FROM (${extracted_trust_rows})
JOIN metric_map USING (metric)
