WITH landed AS (
    SELECT * FROM (${ingest_weather_snapshots})
    QUALIFY row_number() OVER (
        PARTITION BY city, obs_date ORDER BY extract_date DESC, file_path DESC
    ) = 1
),
history AS (
    SELECT city, obs_date, avg(COLUMNS(* EXCLUDE (city, obs_date, latitude, longitude)))
    FROM weather
    GROUP BY city, obs_date
)
SELECT city, obs_date,
       landed.* EXCLUDE (file_path, extract_date, obs_date, city, latitude, longitude),
       extract_date,
       if(history.city IS NULL, 'inserted', 'updated') AS outcome
FROM landed
LEFT JOIN history USING (city, obs_date)
UNION ALL
SELECT *, NULL, 'kept' FROM history ANTI JOIN landed USING (city, obs_date)
