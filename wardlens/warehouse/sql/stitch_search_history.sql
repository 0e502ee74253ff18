WITH weeks AS (
    SELECT keyword, extract_date, week_start, max(search_volume) AS search_volume,
           dense_rank() OVER (PARTITION BY keyword ORDER BY extract_date DESC NULLS LAST) AS age
    FROM (FROM (${ingest_search_snapshots}) UNION ALL BY NAME FROM trends)
    WHERE week_start IS NOT NULL AND search_volume IS NOT NULL
    GROUP BY keyword, extract_date, week_start
),
ratios AS (
    SELECT own.keyword, own.age,
           sum(newer.search_volume) AS newer_sum,
           sum(own.search_volume) FILTER (newer.age IS NOT NULL) AS own_sum
    FROM weeks own
    LEFT JOIN weeks newer
        ON newer.keyword = own.keyword AND newer.week_start = own.week_start
        AND newer.age = own.age - 1
    GROUP BY ALL
),
factors AS (
    SELECT keyword, age,
           product(CASE WHEN newer_sum > 0 AND own_sum > 0 THEN newer_sum / own_sum ELSE 1 END)
               OVER (PARTITION BY keyword ORDER BY age) AS scale_factor
    FROM ratios
)
SELECT keyword, week_start, extract_date, search_volume, scale_factor,
       search_volume * scale_factor AS scaled_volume
FROM weeks
JOIN factors USING (keyword, age)
QUALIFY age = min(age) OVER (PARTITION BY keyword, week_start)
