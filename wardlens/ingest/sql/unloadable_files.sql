-- The landed files that give no record.
SELECT file_path, feed, subject, extract_date, length(body)::INTEGER AS body_length
FROM landed_files
ANTI JOIN (${landed_records}) USING (file_path)
