SELECT region_name,
       avg(region_occupancy_rate) AS avg_occupancy,
       count(*) FILTER (region_occupancy_rate > 0.92) AS days_above_92,
       count(*) AS days_observed,
       days_above_92 / days_observed AS share_above_92,
       CASE
           WHEN round(avg_occupancy, 12) > 0.95 THEN 'Critical'
           WHEN round(avg_occupancy, 12) > 0.92 THEN 'High'
           WHEN round(avg_occupancy, 12) > 0.90 THEN 'Elevated'
           WHEN avg_occupancy IS NOT NULL THEN 'Moderate'
       END AS risk_level
FROM (${region_days})
GROUP BY region_name
