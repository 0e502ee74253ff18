SELECT *, false AS is_new, org_key AS previous_key FROM dim_org
UNION ALL
SELECT (SELECT coalesce(max(org_key), 0) FROM dim_org)
           + row_number() OVER (ORDER BY trust_code, trust_name, region_name NULLS FIRST),
       *, true, NULL
FROM (
    SELECT trust_code, trust_name, region_name FROM (${extracted_trust_rows})
    EXCEPT
    SELECT trust_code, trust_name, region_name FROM dim_org
)
