SELECT region_name, w.city, weather_records
FROM (SELECT city, count(*) AS weather_records FROM weather GROUP BY ALL) w
JOIN region_city r ON (r.city = w.city AND NOT is_proxy) OR list_contains(other_cities, w.city)
