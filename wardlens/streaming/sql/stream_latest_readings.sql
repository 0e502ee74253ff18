SELECT report_date, trust_code, metric_name, metric_value, reported_at,
       min(reported_at) OVER versions AS first_reported_at
FROM fact_daily
WINDOW versions AS (PARTITION BY report_date, trust_code, metric_name)
QUALIFY row_number() OVER (versions ORDER BY reported_at DESC, metric_value DESC NULLS LAST) = 1
