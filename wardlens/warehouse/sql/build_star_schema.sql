SELECT report_date,
       strftime(report_date, '%Y%m%d')::BIGINT AS date_key,
       dense_rank() OVER (ORDER BY trust_code, trust_name, region_name NULLS FIRST) AS org_key,
       dense_rank() OVER (ORDER BY service_name, service_category) AS service_key,
       trust_code, trust_name, region_name, service_name, service_category, metric_name,
       metric_value
FROM (${clean_bed_extract})
