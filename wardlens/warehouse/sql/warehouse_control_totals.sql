SELECT org_key, o.trust_code, o.trust_name, o.region_name,
       count(*) AS fact_rows,
       count(*) - count(metric_value) AS null_values,
       sum(metric_value) AS value_sum,
       min(report_date) AS first_date,
       max(reported_at) AS last_reported_at
FROM fact_daily
LEFT JOIN dim_org o USING (org_key)
GROUP BY ALL
