SELECT report_date, trust_code, metric_name, metric_value, reported_at AS updated_at,
       CASE
           WHEN is_stored THEN 'kept'
           WHEN bool_or(is_stored) OVER versions THEN 'updated'
           ELSE 'inserted'
       END AS outcome
FROM (
    SELECT *, true AS is_stored FROM fact_daily
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM (${clean_bed_extract})
)
WINDOW versions AS (PARTITION BY report_date, trust_code, metric_name)
QUALIFY row_number() OVER (
    versions ORDER BY reported_at DESC, metric_value DESC NULLS LAST, is_stored DESC
) = 1
