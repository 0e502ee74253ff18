WITH interest AS (${daily_interest}),
days AS (
    SELECT d.*,
           CASE WHEN today.trend_cold_flu::BIGINT * 10 > earlier.trend_cold_flu::BIGINT * 12
                     AND flu_beds_occupied > 0
                THEN flu_beds_occupied * 0.05 ELSE 0 END AS added,
           CASE WHEN EXISTS (
               FROM (${cold_snap_planning}) s
               WHERE s.region_name = d.region_name
                 AND d.report_date BETWEEN s.planning_date AND s.end_date
           ) THEN 0.92 ELSE 1 END::DOUBLE AS staying
    FROM (${trust_days}) d
    LEFT JOIN interest today ON today.report_date = d.report_date
    LEFT JOIN interest earlier ON earlier.report_date = d.report_date - 7
    WHERE ga_beds_open > 0 AND ga_beds_occupied IS NOT NULL
),
simulated AS (
    SELECT region_name, ga_beds_open,
           unnest(['baseline', 'flu_surge', 'early_discharge', 'combined']) AS scenario,
           unnest([ga_beds_occupied, ga_beds_occupied + added, ga_beds_occupied * staying,
                   (ga_beds_occupied + added) * staying]) AS beds
    FROM days
),
regions AS (
    SELECT region_name, scenario, count(*) AS trust_days, sum(beds) AS bed_days,
           sum(beds) / sum(ga_beds_open) AS occupancy_rate,
           count(*) FILTER (round(beds / ga_beds_open, 9) > 0.85) AS high_pressure_days
    FROM simulated
    GROUP BY ALL
)
SELECT *,
       high_pressure_days
           - max(high_pressure_days) FILTER (scenario = 'baseline') OVER (PARTITION BY region_name)
           AS pressure_days_change
FROM regions
