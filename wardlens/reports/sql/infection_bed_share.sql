SELECT report_date, region_name, infection,
       count(*) AS trusts_reporting,
       sum(beds) AS infection_beds,
       sum(ga_beds_occupied) AS occupied_beds,
       sum(beds) / sum(ga_beds_occupied) AS bed_share
FROM (
    SELECT *,
           unnest(['flu', 'rsv']) AS infection,
           unnest([flu_beds_occupied, rsv_beds_occupied]) AS beds
    FROM (${trust_days})
)
WHERE beds >= 0 AND ga_beds_occupied > 0
GROUP BY ALL
