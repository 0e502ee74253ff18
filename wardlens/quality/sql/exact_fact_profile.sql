-- The exact counts that the sketched profile estimates.
SELECT metric_name,
       count(*) AS total_records,
       min(report_date) AS min_date,
       max(report_date) AS max_date,
       count(DISTINCT trust_code) AS approx_trusts,
       count(DISTINCT region_name) AS approx_regions,
       count(DISTINCT (trust_code, report_date)) AS approx_trust_days
FROM fact_daily
GROUP BY ALL
