SELECT report_date, org_key, trust_code, trust_name, region_name, ga_beds_open, ga_beds_occupied,
       ga_occupancy_rate, is_high_pressure_event,
       avg(ga_occupancy_rate) OVER (history ROWS 6 PRECEDING) AS ga_occupancy_7day_avg,
       lag(ga_beds_occupied) OVER history AS ga_occupied_lag_1,
       cc_beds_open, cc_beds_occupied,
       CASE WHEN cc_beds_open > 0 THEN cc_beds_occupied / cc_beds_open ELSE 0 END
           AS cc_occupancy_rate,
       flu_beds_occupied,
       flu_beds_occupied * 1.05 AS simulated_flu_beds_spike,
       region_temp_mean, region_rain_sum, trend_ae_wait, trend_cold_flu
FROM (${trust_days})
LEFT JOIN (${regional_context}) USING (report_date, region_name)
WINDOW history AS (PARTITION BY trust_code ORDER BY report_date, org_key)
