SELECT * EXCLUDE (ga_occupancy_rate, is_high_pressure_event) FROM (${trust_days})
