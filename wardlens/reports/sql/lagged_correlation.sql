WITH lagged AS (
    SELECT d.*, region_temp_mean, trend_cold_flu
    FROM (SELECT *, unnest(range(15))::INTEGER AS lag_days FROM (${region_days})) d
    LEFT JOIN (${region_weather}) w
        ON w.region_name = d.region_name AND w.report_date = d.report_date - lag_days
    LEFT JOIN (${daily_interest}) i ON i.report_date = d.report_date - lag_days
    WHERE d.region_name IS NOT NULL
),
fits AS (
    SELECT region_name, driver, lag_days,
           count(x + y) AS pairs,
           count(DISTINCT round(x, 10)) FILTER (y IS NOT NULL) > 1
               AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1 AS both_vary,
           corr(y, x) AS correlation,
           regr_slope(y, x) AS slope
    FROM (
        SELECT region_name, lag_days,
               unnest(['temperature', 'search']) AS driver,
               unnest([region_temp_mean, trend_cold_flu]) AS x,
               unnest([cc_patients, flu_patients]) AS y
        FROM lagged
    )
    GROUP BY ALL
)
SELECT region_name, driver, lag_days, pairs,
       CASE WHEN both_vary THEN correlation END AS correlation,
       CASE WHEN both_vary THEN slope END AS slope
FROM fits
