SELECT file_path, extract_date,
       make_timestamp((start_s + day * step_s + utc_offset_s) * 1000000)::DATE AS obs_date,
       subject AS city, latitude, longitude,
       v[1][day + 1] AS temp_max,
       v[2][day + 1] AS temp_min,
       v[3][day + 1] AS temp_mean,
       v[4][day + 1] AS precipitation_sum,
       v[5][day + 1] AS rain_sum,
       v[6][day + 1] AS snowfall_sum,
       v[7][day + 1] AS precipitation_hours,
       v[8][day + 1] AS wind_speed_max
FROM (
    SELECT *, unnest(range(days)) AS day
    FROM (
        SELECT *,
               try_cast(doc ->> 'latitude' AS DOUBLE) AS latitude,
               try_cast(doc ->> 'longitude' AS DOUBLE) AS longitude,
               try_cast(series AS DOUBLE[][]) AS v
        FROM (${weather_responses})
        WHERE is_good
    )
)
