-- Demand per temperature band; the limits are degrees Celsius and the labels those shown to users.
SELECT CASE
           WHEN region_temp_mean < 0 THEN '< 0°C (Freezing)'
           WHEN region_temp_mean < 5 THEN '0-5°C (Very Cold)'
           WHEN region_temp_mean < 10 THEN '5-10°C (Cold)'
           WHEN region_temp_mean < 15 THEN '10-15°C (Mild)'
           ELSE '> 15°C (Warm)'
       END AS temperature_band,
       count(*) AS observation_count,
       avg(cc_patients) AS avg_cc_patients,
       avg(flu_patients) AS avg_flu_patients,
       avg(region_beds_occupied) AS avg_ga_patients
FROM (${region_days_in_context})
WHERE region_temp_mean IS NOT NULL
GROUP BY 1
