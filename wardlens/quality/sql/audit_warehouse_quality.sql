WITH keys AS (SELECT * FROM (${check_foreign_keys}) WHERE table_name = 'fact_daily'),
capacity AS (${check_over_capacity}),
uniqueness AS (${check_key_uniqueness}),
conflicts AS (${check_code_name_conflicts})
SELECT *, issue_count = 0 AS passed
FROM (
    VALUES
    ('orphan_org', (SELECT mismatched_count FROM keys WHERE dimension = 'dim_org')),
    ('orphan_service', (SELECT mismatched_count FROM keys WHERE dimension = 'dim_service')),
    ('orphan_date', (SELECT mismatched_count FROM keys WHERE dimension = 'dim_date')),
    ('null_value', (SELECT count(*) FROM fact_daily WHERE metric_value IS NULL)),
    ('negative_value', (SELECT count(*) FROM fact_daily WHERE metric_value < 0)),
    ('ga_over_capacity',
     (SELECT occupancy_exceeds_capacity FROM capacity WHERE table_name = 'fact_ga_beds')),
    ('cc_over_capacity',
     (SELECT occupancy_exceeds_capacity FROM capacity WHERE table_name = 'fact_cc_adult')),
    ('repeated_code', (SELECT total - unique_codes FROM uniqueness WHERE table_name = 'dim_org')),
    ('repeated_category',
     (SELECT total - unique_codes FROM uniqueness WHERE table_name = 'dim_service')),
    ('code_with_many_names', (SELECT count(*) FROM conflicts WHERE issue_type LIKE '% for Code')),
    ('name_with_many_codes', (SELECT count(*) FROM conflicts WHERE issue_type LIKE '% for Name'))
) checks(check_name, issue_count)
