WITH regions AS (
    SELECT report_date, region_name,
           sum(ga_beds_open) AS beds_open,
           sum(ga_beds_occupied) AS beds_occupied,
           greatest(beds_occupied - floor(95 * beds_open / 100), 0) AS excess,
           greatest(floor(95 * beds_open / 100) - beds_occupied, 0) AS spare
    FROM (${usable_trust_days})
    WHERE region_name IS NOT NULL
    GROUP BY report_date, region_name
)
SELECT * EXCLUDE (sent_before, received_before),
       least(greatest(day_transfers - sent_before, 0), excess) AS moved_out,
       least(greatest(day_transfers - received_before, 0), spare) AS moved_in
FROM (
    SELECT *,
           least(sum(excess) OVER day, sum(spare) OVER day) AS day_transfers,
           sum(excess) OVER (day ORDER BY excess DESC, region_name) - excess AS sent_before,
           sum(spare) OVER (day ORDER BY spare DESC, region_name) - spare AS received_before
    FROM regions
    WINDOW day AS (PARTITION BY report_date)
)
