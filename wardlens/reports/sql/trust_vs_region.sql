SELECT report_date, org_key, trust_code, trust_name, region_name,
       ga_occupancy_rate AS trust_occupancy,
       region_occupancy_rate AS regional_average,
       trust_occupancy - regional_average AS variance_from_regional_avg,
       CASE
           WHEN trust_occupancy > regional_average + 0.05 THEN 'Above Average (+5%)'
           WHEN trust_occupancy < regional_average - 0.05 THEN 'Below Average (-5%)'
           ELSE 'Within Normal Range'
       END AS performance_status
FROM (${trust_days})
JOIN (${region_days}) USING (report_date, region_name)
WHERE ga_occupancy_rate IS NOT NULL
