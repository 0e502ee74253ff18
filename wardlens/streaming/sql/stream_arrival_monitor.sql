SELECT date_trunc('hour', reported_at) AS hour_start, region_name,
       count(*) AS rows_received,
       count(*) - count(metric_value) AS null_values,
       count(*) FILTER (metric_value < 0) AS negative_values,
       count(*) FILTER (reported_at::DATE - report_date > 1) AS late_rows,
       max(reported_at::DATE - report_date)::INTEGER AS max_delay_days
FROM fact_daily
GROUP BY ALL
