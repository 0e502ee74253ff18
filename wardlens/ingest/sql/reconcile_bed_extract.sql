SELECT file_name,
       count(*) AS total_rows,
       count(*) FILTER (fate = 'total') AS summary_rows,
       count(*) FILTER (fate = 'unidentified') AS unidentified_rows,
       count(*) FILTER (fate = 'unmapped') AS unmapped_rows,
       count(*) FILTER (fate = 'numeric') AS numeric_rows,
       count(*) FILTER (fate = 'other') AS non_numeric_rows,
       sum(metric_value) FILTER (fate = 'numeric') AS value_sum,
       coalesce(list_sort(list(DISTINCT metric) FILTER (fate = 'unmapped')), []) AS unmapped_metrics
FROM (
    SELECT *,
           CASE
               WHEN is_total THEN 'total'
               WHEN trust_code IS NULL OR trust_name IS NULL THEN 'unidentified'
               WHEN metric NOT IN (SELECT metric FROM metric_map) THEN 'unmapped'
               WHEN metric_value IS NOT NULL THEN 'numeric'
               ELSE 'other'
           END AS fate
    FROM (${trimmed_extract})
)
GROUP BY ALL
