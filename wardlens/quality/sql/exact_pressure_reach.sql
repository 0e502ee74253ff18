-- The exact counts that the daily pressure sketches estimate.
SELECT DISTINCT report_date,
       count(code) OVER (PARTITION BY report_date) AS pressured_trust_days,
       count(DISTINCT code) OVER (ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING)
           AS approx_trusts_7_days,
       count(DISTINCT code) OVER (ORDER BY report_date) AS approx_trusts_to_date
FROM (
    SELECT report_date, CASE WHEN ga_occupancy_rate > 0.85 THEN trust_code END AS code
    FROM (${trust_days})
)
