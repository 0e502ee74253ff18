-- Region-days with their weather and search interest.
SELECT * FROM (${region_days}) LEFT JOIN (${regional_context}) USING (report_date, region_name)
