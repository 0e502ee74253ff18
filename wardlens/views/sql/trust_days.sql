-- A row per date and known organisation, with each metric at its largest value.
SELECT *,
       CASE WHEN ga_beds_open > 0 THEN ga_beds_occupied / ga_beds_open ELSE 0 END
           AS ga_occupancy_rate,
       CASE WHEN ga_occupancy_rate > 0.85 THEN 1 ELSE 0 END AS is_high_pressure_event
FROM (
    SELECT report_date, org_key, o.trust_code, o.trust_name, o.region_name,
           max(metric_value) FILTER (metric_name = 'beds_open') AS ga_beds_open,
           max(metric_value) FILTER (metric_name = 'beds_occupied') AS ga_beds_occupied,
           max(metric_value) FILTER (metric_name = 'cc_adult_beds_open') AS cc_beds_open,
           max(metric_value) FILTER (metric_name = 'cc_adult_beds_occupied') AS cc_beds_occupied,
           max(metric_value) FILTER (metric_name = 'flu_beds_occupied') AS flu_beds_occupied,
           max(metric_value) FILTER (metric_name = 'rsv_beds_occupied') AS rsv_beds_occupied
    FROM fact_daily
    JOIN dim_org o USING (org_key)
    GROUP BY ALL
)
