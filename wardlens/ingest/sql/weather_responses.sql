-- The landed weather files, parsed, and whether each is well-formed.
SELECT *,
       greatest(ceil((end_s - start_s) / nullif(step_s, 0)), 0)::BIGINT AS days,
       coalesce(
           start_s + end_s + utc_offset_s IS NOT NULL
               AND step_s >= 86400
               AND len(series) = 8
               AND list_bool_and(list_transform(series, lambda s:
                   json_type(s) = 'ARRAY'
                   AND json_array_length(s) = days
                   AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(s, '$[*]'))
               )),
           false
       ) AS is_good
FROM (
    SELECT * EXCLUDE (axis),
           axis[1] AS start_s, axis[2] AS end_s, axis[3] AS step_s, axis[4] AS utc_offset_s
    FROM (
        SELECT *,
               CASE WHEN json_valid(body) THEN body END AS doc,
               json_extract(doc, '$.variables[*]') AS series,
               list_transform(
                   json_extract(doc, ['start_s', 'end_s', 'step_s', 'utc_offset_s']),
                   lambda n: CASE WHEN json_type(n) LIKE '%BIGINT' THEN try_cast(n AS BIGINT) END
               ) AS axis
        FROM landed_files
        WHERE feed = 'weather'
    )
)
