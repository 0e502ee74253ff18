SELECT issue_type, identifier,
       count(DISTINCT partner) AS conflict_count,
       list_sort(list(DISTINCT partner)) AS conflicts
FROM (
    SELECT unnest(['Duplicate Names for Code', 'Duplicate Codes for Name']) AS issue_type,
           unnest([trust_code, trust_name]) AS identifier,
           unnest([trust_name, trust_code]) AS partner
    FROM dim_org
)
GROUP BY ALL
HAVING conflict_count > 1
