-- The mean weather of each region's city, on every date that has any.
SELECT obs_date AS report_date, region_name, city,
       avg(temp_mean) AS region_temp_mean,
       avg(rain_sum) AS region_rain_sum
FROM weather
JOIN region_city USING (city)
GROUP BY ALL
