SELECT *,
       if(
           5 * trend_cold_flu_7days_prior::BIGINT > 6 * trend_cold_flu_14days_prior::BIGINT,
           'Trend Spike Detected 7 Days Prior',
           'No Early Warning'
       ) AS early_warning_signal
FROM (
    SELECT report_date, region_name,
           flu_patients AS total_flu_patients,
           trend_cold_flu AS current_trend,
           lag(trend_cold_flu, 7) OVER history AS trend_cold_flu_7days_prior,
           lag(trend_cold_flu, 14) OVER history AS trend_cold_flu_14days_prior
    FROM (${region_days_in_context})
    WINDOW history AS (PARTITION BY region_name ORDER BY report_date)
)
WHERE region_name IS NOT NULL AND trend_cold_flu_14days_prior IS NOT NULL
