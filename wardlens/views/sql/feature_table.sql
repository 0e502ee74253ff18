SELECT report_date, org_key, trust_code, region_name, ga_beds_occupied, ga_beds_open,
       ga_occupancy_rate, is_high_pressure_event, ga_occupancy_7day_avg, ga_occupied_lag_1,
       region_temp_mean, trend_cold_flu, flu_beds_occupied AS current_flu_beds,
       simulated_flu_beds_spike
FROM (${capacity_features})
