WITH grid AS (
    SELECT org_key, report_date, arrived,
           count(arrived) OVER (PARTITION BY org_key ORDER BY report_date) AS reports_so_far
    FROM (
        SELECT org_key, unnest((SELECT list(DISTINCT report_date) FROM fact_daily)) AS report_date
        FROM dim_org
    )
    LEFT JOIN (
        SELECT org_key, report_date, min(reported_at)::DATE AS arrived
        FROM fact_daily
        WHERE metric_value IS NOT NULL
        GROUP BY ALL
    ) USING (org_key, report_date)
),
gaps AS (
    SELECT *, count(*) FILTER (arrived IS NULL) OVER (PARTITION BY org_key, reports_so_far) AS gap
    FROM grid
)
SELECT org_key, trust_code,
       count(arrived) AS days_reported,
       count(report_date) - count(arrived) AS days_missing,
       count(arrived) / nullif(count(report_date), 0) AS completeness,
       coalesce(max(gap), 0) AS longest_gap,
       count(*) FILTER (arrived - report_date > 1) AS late_days
FROM dim_org
LEFT JOIN gaps USING (org_key)
GROUP BY ALL
