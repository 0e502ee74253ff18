SELECT week_start,
       max(search_volume) FILTER (keyword = 'A&E wait times') AS trend_ae_wait,
       max(search_volume) FILTER (keyword = 'cold and flu') AS trend_cold_flu,
       max(search_volume) FILTER (keyword = 'emergency room') AS trend_emergency,
       max(search_volume) FILTER (keyword = 'fever') AS trend_fever,
       max(search_volume) FILTER (keyword = 'flu symptoms') AS trend_flu_symptoms
FROM trends
GROUP BY ALL
