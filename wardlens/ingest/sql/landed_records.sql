-- The file and date of every record in any feed.
SELECT file_path, obs_date AS record_date FROM (${ingest_weather_snapshots})
UNION ALL
SELECT file_path, week_start FROM (${ingest_search_snapshots})
UNION ALL
SELECT file_path, report_date FROM (${ingest_bed_feed})
