SELECT * EXCLUDE (cc_patients, flu_patients) FROM (${region_days})
