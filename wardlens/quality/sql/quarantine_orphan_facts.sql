SELECT report_date, org_key, service_key, trust_code, metric_name, metric_value, reported_at,
       missing_org, missing_service, missing_date
FROM (${flagged_facts})
WHERE table_name = 'fact_daily' AND (missing_org OR missing_service OR missing_date)
