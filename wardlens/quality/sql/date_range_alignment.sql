SELECT table_name AS source, min_date AS start_date, max_date AS end_date, distinct_dates AS days
FROM (${summarize_warehouse})
WHERE table_name IN ('fact_daily', 'weather', 'trends')
