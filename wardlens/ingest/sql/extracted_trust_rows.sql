-- The extract without national totals and unidentified rows.
SELECT * FROM (${trimmed_extract})
WHERE NOT is_total AND trust_code IS NOT NULL AND trust_name IS NOT NULL
