SELECT extract_date, feed,
       count(DISTINCT f.file_path) AS files,
       count(DISTINCT f.file_path) - count(DISTINCT r.file_path) AS skipped_files,
       count(r.file_path) AS records,
       count(DISTINCT subject) FILTER (r.file_path IS NOT NULL) AS subjects,
       min(record_date) AS first_date,
       max(record_date) AS last_date,
       coalesce(
           list_sort(list(DISTINCT subject) FILTER (feed = 'search' AND r.file_path IS NOT NULL)),
           []
       ) AS keywords,
       CASE
           WHEN records > 0 THEN 'OK'
           WHEN feed = 'beds' THEN 'Manual download required'
           ELSE 'No data retrieved'
       END AS status
FROM (SELECT DISTINCT extract_date, unnest(['weather', 'search', 'beds']) AS feed FROM landed_files)
LEFT JOIN landed_files f USING (extract_date, feed)
LEFT JOIN (${landed_records}) r ON r.file_path = f.file_path
GROUP BY extract_date, feed
