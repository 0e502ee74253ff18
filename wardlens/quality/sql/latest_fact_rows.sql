SELECT report_date, trust_code, metric_name, reported_at, metric_value
FROM fact_daily
ORDER BY report_date DESC, trust_code, metric_name, reported_at DESC, metric_value DESC NULLS LAST
LIMIT 1000
