WITH days AS (${trust_days})
SELECT d.report_date, d.org_key, d.ga_occupancy_rate,
       avg(e.ga_occupancy_rate) FILTER (d.report_date - e.report_date < 7) AS occupancy_7day_avg,
       count(e.ga_occupancy_rate) FILTER (d.report_date - e.report_date < 7) AS days_in_window,
       max(e.ga_beds_occupied) FILTER (d.report_date - e.report_date = 1) AS occupied_lag_1,
       max(e.ga_beds_occupied) FILTER (d.report_date - e.report_date = 7) AS occupied_lag_7,
       max(e.ga_beds_occupied) FILTER (d.report_date - e.report_date = 14) AS occupied_lag_14
FROM days d
JOIN days e ON e.org_key = d.org_key AND e.report_date BETWEEN d.report_date - 14 AND d.report_date
GROUP BY ALL
