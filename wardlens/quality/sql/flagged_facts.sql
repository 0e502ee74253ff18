-- The rows of all facts, with a flag for each dimension that lacks their key.
SELECT *,
       NOT EXISTS (FROM dim_org d WHERE d.org_key = f.org_key) AS missing_org,
       NOT EXISTS (FROM dim_service d WHERE d.service_key = f.service_key) AS missing_service,
       NOT EXISTS (FROM dim_date d WHERE d.cal_date = f.report_date) AS missing_date
FROM (${all_facts}) f
