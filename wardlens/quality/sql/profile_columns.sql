WITH documents AS (
    SELECT 'fact_daily' AS table_name, to_json(t) AS doc FROM fact_daily t
    UNION ALL SELECT 'dim_org', to_json(t) FROM dim_org t
    UNION ALL SELECT 'dim_date', to_json(t) FROM dim_date t
    UNION ALL SELECT 'dim_service', to_json(t) FROM dim_service t
    UNION ALL SELECT 'weather', to_json(t) FROM weather t
    UNION ALL SELECT 'trends', to_json(t) FROM trends t
),
counts AS (
    SELECT table_name, column_name, count(*) AS cells, count(text) AS filled,
           max(length(text)) AS longest
    FROM (
        SELECT table_name, unnest(json_keys(doc)) AS column_name, unnest(doc ->> '$.*') AS text
        FROM documents
    )
    GROUP BY ALL
)
SELECT table_name, column_name, ordinal_position,
       CASE c.data_type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'INTEGER' THEN 'int'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           ELSE lower(c.data_type)
       END AS data_type,
       coalesce(cells, 0) AS row_count,
       coalesce(cells - filled, 0) AS null_count,
       CASE WHEN c.data_type = 'VARCHAR' THEN longest::INTEGER END AS max_length
FROM information_schema.columns c
LEFT JOIN counts USING (table_name, column_name)
WHERE table_name IN ('fact_daily', 'dim_org', 'dim_date', 'dim_service', 'weather', 'trends')
