SELECT cal_date, max(COLUMNS('^trend_'))
FROM dim_date
LEFT JOIN (${expand_weekly_to_daily}) USING (cal_date)
GROUP BY cal_date
