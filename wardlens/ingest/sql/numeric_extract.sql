-- The extract with the number that each raw value holds, if any.
SELECT *,
       CASE
           WHEN regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               AND isfinite(try_cast(raw_value AS DOUBLE))
           THEN try_cast(raw_value AS DOUBLE)
       END AS metric_value
FROM bed_extract
