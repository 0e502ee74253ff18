SELECT 'daily_system_pressure' AS report, count(*) AS row_count,
       sum(system_occupied_beds) AS control_total
FROM (${daily_system_pressure})
UNION ALL
SELECT 'weekly_region_ranking', count(*), sum(total_high_pressure_days)
FROM (${weekly_region_ranking})
UNION ALL
SELECT 'trust_vs_region', count(*), sum(trust_occupancy) FROM (${trust_vs_region})
UNION ALL
SELECT 'early_warning_signals', count(*), sum(total_flu_patients) FROM (${early_warning_signals})
UNION ALL
SELECT 'temperature_impact', count(*), sum(observation_count) FROM (${temperature_impact})
UNION ALL
SELECT 'week_over_week', count(*), sum(total_weekly_occupied) FROM (${week_over_week})
