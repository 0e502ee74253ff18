SELECT 'Nulls by Date' AS analysis_type,
       strftime(report_date, '%Y-%m-%d') AS date_str,
       count(*) - count(metric_value) AS null_count
FROM fact_daily
GROUP BY ALL
HAVING null_count > 50
