-- Each region-day's rate beside the same region's rate seven days later.
WITH days AS (
    SELECT region_name, report_date, sum(ga_beds_occupied) / sum(ga_beds_open) AS rate
    FROM (${usable_trust_days})
    GROUP BY ALL
)
SELECT d.region_name, d.report_date,
       later.report_date AS target_date,
       d.rate AS current_rate,
       later.rate AS actual_rate
FROM days d
JOIN days later ON later.region_name = d.region_name AND later.report_date = d.report_date + 7
