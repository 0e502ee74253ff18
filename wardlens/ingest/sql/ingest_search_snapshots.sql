WITH files AS (
    SELECT *,
           list_transform(
               regexp_extract_all(body, '(?:"[^"]*"|[^\r\n])+'),
               lambda line: list_transform(
                   regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,])*)', 1),
                   lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
               )
           ) AS lines
    FROM landed_files
    WHERE feed = 'search'
),
entries AS (
    SELECT *, fields[date_field] AS date_text, fields[volume_field] AS volume_text
    FROM (
        SELECT file_path, extract_date, subject,
               list_position(lines[1], 'date') AS date_field,
               list_position(lines[1], subject) AS volume_field,
               unnest(lines[2:]) AS fields
        FROM files
    )
    WHERE date_field IS NOT NULL AND volume_field IS NOT NULL
)
SELECT file_path, extract_date,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
           THEN try_cast(date_text AS DATE)
       END AS week_start,
       CASE WHEN regexp_full_match(volume_text, '\d{1,9}') THEN volume_text::INTEGER END
           AS search_volume,
       subject AS keyword
FROM entries
