SELECT 'Nulls by Region' AS analysis_type, region_name, count(*) - count(metric_value) AS null_count
FROM fact_daily
GROUP BY ALL
HAVING null_count > 0
