SELECT report_date, org_key, trust_code, region_name, metric_name,
       coalesce(metric_value, peer_mean) AS filled_value,
       metric_value IS NULL AND peer_mean IS NOT NULL AS is_imputed
FROM (
    SELECT *,
           avg(metric_value) FILTER (region_name IS NOT NULL)
               OVER (PARTITION BY report_date, region_name, metric_name) AS peer_mean
    FROM fact_daily
)
