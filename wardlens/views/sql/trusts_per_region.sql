SELECT region_name, count(DISTINCT trust_code) AS trust_count FROM dim_org GROUP BY ALL
