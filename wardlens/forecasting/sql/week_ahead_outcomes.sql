-- Each usable trust-day beside the same trust's rate seven days later.
WITH days AS (${usable_trust_days})
SELECT d.org_key, d.report_date,
       later.report_date AS target_date,
       d.ga_occupancy_rate AS current_rate,
       later.ga_occupancy_rate AS actual_rate
FROM days d
JOIN days later ON later.org_key = d.org_key AND later.report_date = d.report_date + 7
