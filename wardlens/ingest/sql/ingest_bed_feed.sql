SELECT file_path, extract_date,
       CASE WHEN regexp_full_match(report ->> 'date', '\d{4}-\d\d-\d\d')
           THEN try_cast(report ->> 'date' AS DATE)
       END AS report_date,
       CASE WHEN json_type(report, 'trust_code') = 'VARCHAR' THEN report ->> 'trust_code' END
           AS trust_code,
       CASE WHEN json_type(report, 'metric_name') = 'VARCHAR' THEN report ->> 'metric_name' END
           AS metric_name,
       CASE WHEN json_type(report, 'metric_value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN (report ->> 'metric_value')::DOUBLE
       END AS metric_value
FROM (
    SELECT file_path, extract_date, unnest(json_extract(doc, '$[*]')) AS report
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM landed_files)
    WHERE feed = 'beds' AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
)
