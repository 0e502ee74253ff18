SELECT 'dim_org' AS table_name, count(*) AS total, count(DISTINCT trust_code) AS unique_codes
FROM dim_org
UNION ALL
SELECT 'dim_service', count(*), count(DISTINCT service_category) FROM dim_service
