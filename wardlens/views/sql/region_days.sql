-- Trust-days summed per date and region.
SELECT report_date, region_name,
       sum(ga_beds_open) AS region_beds_open,
       sum(ga_beds_occupied) AS region_beds_occupied,
       CASE WHEN region_beds_open > 0 THEN region_beds_occupied / region_beds_open ELSE 0 END
           AS region_occupancy_rate,
       count(*) AS count_trusts_reporting,
       sum(is_high_pressure_event)::BIGINT AS count_trusts_high_pressure,
       sum(cc_beds_occupied) AS cc_patients,
       sum(flu_beds_occupied) AS flu_patients
FROM (${trust_days})
GROUP BY report_date, region_name
