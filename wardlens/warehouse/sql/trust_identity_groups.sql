WITH RECURSIVE links AS (
    SELECT a.org_key AS source, b.org_key AS target FROM dim_org a JOIN dim_org b USING (trust_code)
    UNION
    SELECT a.org_key, b.org_key FROM dim_org a JOIN dim_org b USING (trust_name)
),
reachable AS (
    SELECT org_key, org_key AS reached FROM dim_org
    UNION
    SELECT org_key, target FROM reachable JOIN links ON source = reached
)
SELECT org_key, trust_code, trust_name, group_key,
       count(*) OVER members AS group_size,
       count(DISTINCT trust_code) OVER members AS code_count,
       count(DISTINCT trust_name) OVER members AS name_count
FROM dim_org
JOIN (SELECT org_key, min(reached) AS group_key FROM reachable GROUP BY ALL) USING (org_key)
WINDOW members AS (PARTITION BY group_key)
