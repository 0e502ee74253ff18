WITH days AS (${region_days}),
interest AS (${daily_interest}),
tests AS (
    SELECT d.region_name,
           d.flu_patients + later.flu_patients + i.trend_cold_flu + earlier.trend_cold_flu
               IS NOT NULL AS is_tested,
           5 * i.trend_cold_flu::BIGINT > 6 * earlier.trend_cold_flu::BIGINT AS is_spike,
           later.flu_patients > d.flu_patients AS is_rise
    FROM days d
    LEFT JOIN days later
        ON later.region_name = d.region_name AND later.report_date = d.report_date + 7
    LEFT JOIN interest i ON i.report_date = d.report_date
    LEFT JOIN interest earlier ON earlier.report_date = d.report_date - 7
    WHERE d.region_name IS NOT NULL
)
SELECT region_name,
       count(*) FILTER (is_tested) AS days_tested,
       count(*) FILTER (is_tested AND is_spike) AS spikes,
       count(*) FILTER (is_tested AND is_spike AND is_rise) AS hits,
       hits / nullif(spikes, 0) AS hit_rate
FROM tests
GROUP BY region_name
