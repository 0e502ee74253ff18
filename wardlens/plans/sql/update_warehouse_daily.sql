-- A full rebuild of the capacity view, on the tables as the extract leaves them.
WITH earlier_rows AS (SELECT report_date, org_key, false AS is_new FROM (${trust_days})),
trusts AS (
    SELECT * REPLACE (
        CASE WHEN is_new
             THEN greatest((SELECT max(org_key) FROM dim_org),
                           (SELECT max(org_key) FROM fact_daily))
                  + row_number() OVER (PARTITION BY is_new ORDER BY org_key)
             ELSE org_key END AS org_key
    )
    FROM (${extend_dim_org})
),
incoming AS (
    SELECT report_date, metric_name, metric_value,
           (SELECT max(org_key) FROM trusts t
            WHERE t.trust_code = e.trust_code AND t.trust_name = e.trust_name
              AND t.region_name IS NOT DISTINCT FROM e.region_name) AS org_key
    FROM (${clean_bed_extract}) e
),
all_facts AS (FROM fact_daily UNION ALL BY NAME FROM incoming),
all_dates AS (SELECT cal_date FROM dim_date UNION SELECT report_date FROM incoming),
rebuilt AS (
    WITH fact_daily AS (FROM all_facts), dim_org AS (FROM trusts), dim_date AS (FROM all_dates)
    FROM (${capacity_features})
)
SELECT report_date, org_key, previous_key, r.* EXCLUDE (report_date, org_key),
       coalesce(e.is_new, true) AS is_new
FROM rebuilt r
JOIN (SELECT org_key, previous_key FROM trusts) USING (org_key)
LEFT JOIN earlier_rows e USING (report_date, org_key)
