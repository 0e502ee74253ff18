-- The trust-days whose occupancy was really measured.
SELECT * FROM (${trust_days}) WHERE ga_beds_open > 0 AND ga_beds_occupied IS NOT NULL
