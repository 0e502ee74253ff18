SELECT row_number() OVER (ORDER BY trust_code, trust_name, region_name NULLS FIRST) AS org_key, *
FROM (SELECT DISTINCT trust_code, trust_name, region_name FROM (${clean_bed_extract}))
