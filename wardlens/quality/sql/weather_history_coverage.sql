WITH grid AS (
    SELECT *, count(copies) OVER (PARTITION BY city ORDER BY obs_date) AS days_so_far
    FROM (
        SELECT city, count(*) AS all_rows,
               (SELECT max(obs_date) FROM weather) - unnest(range(731))::INTEGER AS obs_date
        FROM weather
        GROUP BY city
    )
    LEFT JOIN (SELECT city, obs_date, count(*) AS copies FROM weather GROUP BY ALL)
        USING (city, obs_date)
)
SELECT city,
       coalesce(sum(copies), 0)::BIGINT AS rows_kept,
       max(all_rows) - rows_kept AS rows_expired,
       count(copies) AS days_present,
       731 - days_present AS days_missing,
       min(obs_date) FILTER (copies IS NULL) AS first_missing_date,
       max(gap) AS longest_gap
FROM (
    SELECT *, count(*) FILTER (copies IS NULL) OVER (PARTITION BY city, days_so_far) AS gap
    FROM grid
)
GROUP BY city
