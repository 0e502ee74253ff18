SELECT org_key, min(report_date) AS start_date, max(report_date) AS end_date, trust_code,
       region_name,
       count(*) AS spell_days,
       avg(ga_occupancy_rate) AS mean_rate,
       max(ga_occupancy_rate) AS peak_rate,
       first(report_date ORDER BY ga_occupancy_rate DESC, report_date) AS peak_date
FROM (
    SELECT *,
           report_date - row_number() OVER (PARTITION BY org_key ORDER BY report_date)::INTEGER
               AS spell
    FROM (${trust_days})
    WHERE ga_occupancy_rate > 0.85
)
GROUP BY org_key, trust_code, region_name, spell
