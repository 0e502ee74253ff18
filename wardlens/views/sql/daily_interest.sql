-- The largest search volume among the weeks that cover each date.
SELECT week_start + day::INTEGER AS report_date,
       max(search_volume) FILTER (keyword = 'A&E wait times') AS trend_ae_wait,
       max(search_volume) FILTER (keyword = 'cold and flu') AS trend_cold_flu
FROM (SELECT *, unnest(range(7)) AS day FROM trends)
GROUP BY ALL
