SELECT report_date, region_name, region_beds_open, region_beds_occupied, region_occupancy_rate,
       count_trusts_high_pressure, count_trusts_reporting,
       count_trusts_high_pressure / count_trusts_reporting AS pct_trusts_under_pressure,
       region_temp_mean AS region_avg_temp_c,
       trend_ae_wait AS region_ae_wait_trend
FROM (${region_days_in_context})
