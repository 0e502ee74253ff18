WITH days AS (${trust_days}),
means AS (SELECT avg(ga_occupancy_rate) AS rate FROM days GROUP BY trust_code),
peak AS (
    SELECT * FROM (${region_days})
    WHERE region_name IS NOT NULL AND region_occupancy_rate IS NOT NULL
    ORDER BY region_occupancy_rate DESC, report_date, region_name
    LIMIT 1
)
SELECT (SELECT sum(ga_beds_occupied) / nullif(sum(ga_beds_open), 0) FROM days) AS occupancy_rate,
       count(rate) AS trusts,
       count(*) FILTER (round(rate, 12) > 0.92) AS trusts_above_92,
       trusts_above_92 / nullif(trusts, 0) AS share_above_92,
       (SELECT region_occupancy_rate FROM peak) AS peak_rate,
       (SELECT region_name FROM peak) AS peak_region,
       (SELECT report_date FROM peak) AS peak_date
FROM means
