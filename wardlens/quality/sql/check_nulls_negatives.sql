SELECT table_name,
       count(tested) AS total_rows,
       count(*) FILTER (list_count(tested) < len(tested)) AS null_metrics,
       count(*) FILTER (list_min(tested) < 0) AS negative_metrics
FROM (${fact_names})
LEFT JOIN (${all_facts}) USING (table_name)
GROUP BY ALL
