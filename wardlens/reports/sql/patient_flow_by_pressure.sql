SELECT region_name, metric_name,
       CASE WHEN ga_occupancy_rate > 0.95 THEN 'over_95'
            WHEN ga_occupancy_rate > 0.92 THEN 'over_92'
            WHEN ga_occupancy_rate > 0.85 THEN 'over_85'
            ELSE 'up_to_85' END AS occupancy_band,
       count(*) AS trust_days,
       count(*) FILTER (figure > 0) AS days_affected,
       avg(figure) AS mean_value,
       100 * sum(figure) / sum(ga_beds_open) AS per_100_beds
FROM (${usable_trust_days})
JOIN (
    SELECT report_date, org_key, metric_name, max(metric_value) AS figure
    FROM fact_daily
    WHERE metric_name IN ('ae_closures', 'ae_diverts', 'long_stay_7_days', 'long_stay_14_days',
                          'long_stay_21_days', 'noro_adult_beds_closed', 'noro_child_beds_closed')
    GROUP BY ALL
) USING (report_date, org_key)
WHERE figure >= 0
GROUP BY ALL
