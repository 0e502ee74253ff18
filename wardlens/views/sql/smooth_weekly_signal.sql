SELECT *,
       avg(daily_volume) OVER last_week AS smoothed_volume,
       count(daily_volume) OVER last_week AS days_used
FROM (
    SELECT keyword, week_start + day::INTEGER AS cal_date, max(search_volume) AS daily_volume
    FROM (SELECT *, unnest(range(7)) AS day FROM trends)
    GROUP BY ALL
)
WINDOW last_week AS (PARTITION BY keyword ORDER BY cal_date RANGE INTERVAL 6 DAYS PRECEDING)
