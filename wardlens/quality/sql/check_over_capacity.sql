SELECT table_name,
       count(capacity) AS total_issues,
       count(*) FILTER (occupied > capacity) AS occupancy_exceeds_capacity,
       max(CASE WHEN capacity > 0 THEN 100 * occupied / capacity WHEN capacity <= 0 THEN 0 END)
           AS max_occupancy_rate
FROM (SELECT unnest(['fact_ga_beds', 'fact_cc_adult']) AS table_name)
LEFT JOIN (
    SELECT table_name, tested[1] AS capacity, tested[2] AS occupied
    FROM (${all_facts})
    WHERE list_count(tested) = 2
) USING (table_name)
GROUP BY ALL
