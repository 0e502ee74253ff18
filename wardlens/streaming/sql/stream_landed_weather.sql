SELECT city, extract_date, files, rejected_files,
       count(obs_date) AS days_loaded,
       min(obs_date) AS first_date,
       max(obs_date) AS last_date,
       avg(temp_mean) AS mean_temp_c
FROM (
    SELECT subject AS city, extract_date, count(*) AS files,
           count(*) FILTER (NOT is_good) AS rejected_files
    FROM (${weather_responses})
    GROUP BY ALL
)
LEFT JOIN (${ingest_weather_snapshots}) USING (city, extract_date)
GROUP BY ALL
