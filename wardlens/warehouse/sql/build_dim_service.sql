SELECT row_number() OVER (ORDER BY service_name, service_category) AS service_key, *
FROM (SELECT DISTINCT service_name, service_category FROM (${clean_bed_extract}))
