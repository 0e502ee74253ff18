-- The daily system report from landed_files and a table "extracted" of the workbooks' figures.
SELECT report_date,
       sum(capacity) AS system_total_beds,
       sum(occupied) AS system_occupied_beds,
       sum(occupied) / nullif(sum(capacity), 0) AS system_occupancy_rate,
       count(*) FILTER (capacity > 0 AND occupied / capacity > 0.85) AS trusts_under_pressure,
       count(DISTINCT trust_code) AS total_trusts_reporting,
       sum(critical) AS cc_patients,
       sum(flu) AS flu_patients,
       avg(degrees) AS avg_temperature_c,
       max(interest) FILTER (region_name IS NOT NULL) AS flu_search_trend
FROM (
    SELECT report_date, region_name, trust_code, trust_name,
           max(value) FILTER (metric_name = 'beds_open') AS capacity,
           max(value) FILTER (metric_name = 'beds_occupied') AS occupied,
           max(value) FILTER (metric_name = 'cc_adult_beds_occupied') AS critical,
           max(value) FILTER (metric_name = 'flu_beds_occupied') AS flu
    FROM extracted
    JOIN metric_map USING (metric)
    WHERE trust_code IS NOT NULL
      AND trim(trust_name) NOT ILIKE 'england%'
      AND trim(coalesce(region_name, '')) NOT ILIKE 'england%'
    GROUP BY ALL
)
LEFT JOIN (
    SELECT obs_date AS report_date, region_name, avg(temp_mean) AS degrees
    FROM (${ingest_weather_snapshots})
    JOIN region_city USING (city)
    WHERE extract_date = (SELECT max(extract_date) FROM landed_files)
    GROUP BY ALL
) USING (report_date, region_name)
LEFT JOIN (
    SELECT week_start + day::INTEGER AS report_date, max(search_volume) AS interest
    FROM (SELECT *, unnest(range(7)) AS day FROM (${ingest_search_snapshots}))
    WHERE keyword = 'cold and flu' AND extract_date = (SELECT max(extract_date) FROM landed_files)
    GROUP BY ALL
) USING (report_date)
GROUP BY report_date
