WITH measures AS (
    SELECT 'weather' AS table_name, *
    FROM (SELECT * EXCLUDE (obs_date, city) FROM weather)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'trends', 'search_volume', search_volume FROM trends
)
SELECT table_name, column_name,
       count(value) AS value_count,
       avg(value) AS mean_value,
       stddev_samp(value) AS std_value,
       min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM information_schema.columns
LEFT JOIN measures USING (table_name, column_name)
WHERE table_name IN ('weather', 'trends') AND data_type IN ('DOUBLE', 'INTEGER')
GROUP BY ALL
