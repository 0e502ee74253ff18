SELECT count(*) AS records,
       min(report_date) AS first_date,
       max(report_date) AS last_date,
       count(DISTINCT report_date) AS total_days,
       count(DISTINCT trust_name) AS unique_trusts,
       count(DISTINCT metric) AS unique_metrics,
       coalesce(string_agg(DISTINCT metric, chr(10) ORDER BY metric), '') AS metrics,
       coalesce(string_agg(DISTINCT region_name, chr(10) ORDER BY region_name), '') AS regions
FROM (${numeric_extract})
WHERE trust_name IS NOT NULL AND metric_value IS NOT NULL
