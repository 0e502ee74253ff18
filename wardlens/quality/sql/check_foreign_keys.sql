SELECT *
FROM (
    SELECT table_name,
           unnest(['org_key', 'service_key', 'report_date']) AS column_name,
           unnest(['dim_org', 'dim_service', 'dim_date']) AS dimension,
           unnest([
               count(*) FILTER (missing_org),
               count(*) FILTER (missing_service),
               count(*) FILTER (missing_date)
           ]) AS mismatched_count
    FROM (${fact_names})
    LEFT JOIN (${flagged_facts}) USING (table_name)
    GROUP BY table_name
)
WHERE table_name = 'fact_daily' OR column_name <> 'service_key'
