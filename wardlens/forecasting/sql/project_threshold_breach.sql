SELECT org_key, trust_code,
       count(*) AS days_used,
       regr_intercept(ga_occupancy_rate, day) AS fitted_rate,
       regr_intercept(ga_occupancy_rate, day - 14) AS projected_rate,
       CASE
           WHEN round(fitted_rate, 9) > 0.95 THEN 'already_above'
           WHEN round(projected_rate, 9) > 0.95 THEN 'breach_expected'
           ELSE 'below'
       END AS outlook
FROM (
    SELECT *, report_date - (SELECT max(report_date) FROM fact_daily) AS day
    FROM (${usable_trust_days})
)
WHERE day > -35
GROUP BY org_key, trust_code
HAVING days_used >= 2
