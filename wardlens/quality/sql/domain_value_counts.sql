SELECT domain_name, domain_value, count(*) AS row_count,
       row_number() OVER (PARTITION BY domain_name ORDER BY domain_value) AS sort_position
FROM (
    SELECT 'metric' AS domain_name, metric_name AS domain_value FROM fact_daily
    UNION ALL SELECT 'region', region_name FROM dim_org
    UNION ALL SELECT 'city', city FROM weather
    UNION ALL SELECT 'keyword', keyword FROM trends
)
WHERE domain_value IS NOT NULL
GROUP BY domain_name, domain_value
