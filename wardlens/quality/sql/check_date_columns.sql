SELECT 'fact_daily' AS table_name, 'report_date' AS column_name, 'date' AS data_type,
       count(*) AS row_count, count(*) - count(report_date) AS null_count, 0 AS invalid_count
FROM fact_daily
UNION ALL
SELECT 'fact_daily', 'date_key', 'bigint', count(*), count(*) - count(date_key),
       count(date_key) FILTER (
           date_key < 10000000 OR try_strptime(date_key::VARCHAR, '%Y%m%d') IS NULL
       )
FROM fact_daily
UNION ALL
SELECT 'dim_date', 'date_key', 'bigint', count(*), count(*) - count(date_key),
       count(date_key) FILTER (
           date_key < 10000000 OR try_strptime(date_key::VARCHAR, '%Y%m%d') IS NULL
       )
FROM dim_date
UNION ALL
SELECT 'dim_date', 'cal_date', 'date', count(*), count(*) - count(cal_date), 0 FROM dim_date
UNION ALL
SELECT 'weather', 'obs_date', 'date', count(*), count(*) - count(obs_date), 0 FROM weather
UNION ALL
SELECT 'trends', 'week_start', 'date', count(*), count(*) - count(week_start), 0 FROM trends
