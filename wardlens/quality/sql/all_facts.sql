-- The rows of the long fact and the three wide facts, each under its table's name.
SELECT 'fact_daily' AS table_name, *, [metric_value] AS tested FROM fact_daily
UNION ALL BY NAME
SELECT 'fact_ga_beds' AS table_name, *, [beds_open, beds_occupied] AS tested
FROM (${build_fact_ga_beds})
UNION ALL BY NAME
SELECT 'fact_cc_adult' AS table_name, *, [cc_adult_beds_open, cc_adult_beds_occupied] AS tested
FROM (${build_fact_cc_adult})
UNION ALL BY NAME
SELECT 'fact_flu_beds' AS table_name, *, [flu_beds_occupied, flu_cc_beds_occupied] AS tested
FROM (${build_fact_flu_beds})
