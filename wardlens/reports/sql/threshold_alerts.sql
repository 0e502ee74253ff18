WITH days AS (SELECT * FROM (${region_days_in_context}) WHERE region_name IS NOT NULL)
SELECT report_date, region_name, 'occupancy_over_92' AS alert, region_occupancy_rate AS observed,
       0.92::DOUBLE AS threshold
FROM days WHERE region_occupancy_rate > 0.92
UNION ALL
SELECT report_date, region_name, 'occupancy_over_95', region_occupancy_rate, 0.95
FROM days WHERE region_occupancy_rate > 0.95
UNION ALL
SELECT report_date, region_name, 'cold_under_5', region_temp_mean, 5
FROM days WHERE region_temp_mean < 5
