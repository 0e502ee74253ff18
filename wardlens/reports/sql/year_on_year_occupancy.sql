WITH days AS (${usable_trust_days})
SELECT later.report_date, later.region_name,
       count(*) AS matched_trusts,
       sum(later.ga_beds_occupied) / sum(later.ga_beds_open) AS occupancy_rate,
       sum(earlier.ga_beds_occupied) / sum(earlier.ga_beds_open) AS prior_occupancy_rate,
       100 * (occupancy_rate - prior_occupancy_rate) AS change_points,
       CASE WHEN sum(earlier.ga_beds_occupied) > 0
           THEN 100 * (sum(later.ga_beds_occupied) / sum(earlier.ga_beds_occupied) - 1)
       END AS occupied_pct_change
FROM days later
JOIN days earlier
    ON earlier.org_key = later.org_key AND earlier.report_date = later.report_date - 364
GROUP BY later.report_date, later.region_name
