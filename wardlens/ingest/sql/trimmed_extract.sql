-- The extract with trimmed identities, numeric values, and its national totals marked.
SELECT report_date, metric, file_name, published_at,
       nullif(trim(e.region_name, ' '), '') AS region_name,
       nullif(trim(e.trust_code, ' '), '') AS trust_code,
       nullif(trim(e.trust_name, ' '), '') AS trust_name,
       coalesce(
           trim(e.region_name, ' ') ILIKE 'england%' OR trim(e.trust_name, ' ') ILIKE 'england%',
           false
       ) AS is_total,
       metric_value
FROM (${numeric_extract}) e
