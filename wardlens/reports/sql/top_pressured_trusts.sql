SELECT year, week_num, region_name,
       row_number() OVER (
           PARTITION BY year, week_num, region_name ORDER BY weekly_occupancy DESC, org_key
       )::INTEGER AS place,
       org_key, trust_code, weekly_occupancy, days_reported
FROM (
    SELECT year, week_num, region_name, org_key, trust_code,
           sum(ga_beds_occupied) / sum(ga_beds_open) AS weekly_occupancy,
           count(*) AS days_reported
    FROM (${usable_trust_days})
    JOIN (${reporting_weeks}) USING (report_date)
    GROUP BY ALL
)
QUALIFY place <= 5
