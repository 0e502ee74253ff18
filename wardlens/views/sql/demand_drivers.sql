SELECT report_date, region_name,
       flu_patients AS total_flu_patients,
       cc_patients AS total_critical_care_patients,
       region_beds_occupied AS total_ga_patients,
       region_temp_mean AS avg_temp_c,
       region_rain_sum AS avg_rain_mm,
       trend_cold_flu, trend_ae_wait
FROM (${region_days_in_context})
