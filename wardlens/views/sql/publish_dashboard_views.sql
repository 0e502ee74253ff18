SELECT report_date, trust_code, trust_name, region_name,
       ga_beds_open AS beds_open_general_acute,
       ga_beds_occupied AS beds_occupied_general_acute,
       ga_occupancy_rate AS occupancy_rate_general_acute,
       is_high_pressure_event AS flag_high_pressure_event,
       ga_occupancy_7day_avg AS occupancy_rate_7day_avg,
       cc_beds_open AS beds_open_critical_care,
       cc_beds_occupied AS beds_occupied_critical_care,
       cc_occupancy_rate AS occupancy_rate_critical_care,
       flu_beds_occupied AS beds_occupied_flu,
       simulated_flu_beds_spike AS simulated_flu_spike_5pct,
       region_temp_mean AS weather_temp_mean_c,
       region_rain_sum AS weather_rain_sum_mm,
       trend_ae_wait AS trend_ae_wait_score,
       trend_cold_flu AS trend_cold_flu_score
FROM (${capacity_features})
