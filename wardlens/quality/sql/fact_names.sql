SELECT unnest(['fact_daily', 'fact_ga_beds', 'fact_cc_adult', 'fact_flu_beds']) AS table_name
