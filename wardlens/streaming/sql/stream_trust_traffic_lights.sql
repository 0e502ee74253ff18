SELECT org_key, trust_code, report_date, ga_occupancy_rate AS occupancy_rate, light,
       avg(ga_occupancy_rate) OVER (history RANGE INTERVAL 6 DAYS PRECEDING) AS occupancy_7day_avg,
       CASE WHEN lag(report_date) OVER history = report_date - 1 THEN lag(light) OVER history END
           AS previous_light
FROM (
    SELECT *,
           CASE
               WHEN ga_occupancy_rate > 0.92 THEN 'red'
               WHEN ga_occupancy_rate > 0.85 THEN 'amber'
               ELSE 'green'
           END AS light
    FROM (${usable_trust_days})
)
WINDOW history AS (PARTITION BY org_key ORDER BY report_date)
QUALIFY lead(report_date) OVER history IS NULL
