SELECT region_name, trust_count, city AS mapped_city,
       if(city IS NULL, 'NO MAPPING', 'MAPPED') AS status,
       CASE
           WHEN city IS NULL THEN 'Unknown Coverage'
           WHEN is_proxy THEN 'Missing - Using ' || city || ' as proxy'
           ELSE 'Covered - ' || array_to_string(list_prepend(city, other_cities), '/')
       END AS weather_coverage_status
FROM (${trusts_per_region})
LEFT JOIN region_city USING (region_name)
