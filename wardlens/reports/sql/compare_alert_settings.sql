WITH regions AS (SELECT * FROM (${region_days_in_context}) WHERE region_name IS NOT NULL),
tested AS (
    SELECT 'high_pressure' AS rule, ga_occupancy_rate AS value, NULL AS base FROM (${trust_days})
    UNION ALL
    SELECT 'peer_deviation', trust_occupancy, regional_average FROM (${trust_vs_region})
    UNION ALL
    SELECT 'search_spike', trend_cold_flu_7days_prior, trend_cold_flu_14days_prior
    FROM (${early_warning_signals})
    UNION ALL
    SELECT 'trust_mean', round(avg(ga_occupancy_rate), 12), NULL
    FROM (${trust_days}) GROUP BY trust_code HAVING count(ga_occupancy_rate) > 0
    UNION ALL
    SELECT 'regional_occupancy', region_occupancy_rate, NULL FROM regions
    UNION ALL
    SELECT 'cold_day', region_temp_mean, NULL FROM regions
),
settings AS (
    SELECT rule, unnest(tried)::DOUBLE AS setting, unnest([true, false, false]) AS is_default
    FROM (VALUES
        ('high_pressure', [0.85, 0.9, 0.95]), ('peer_deviation', [0.05, 0.02, 0.1]),
        ('search_spike', [1.2, 1.1, 1.5]), ('trust_mean', [0.92, 0.9, 0.95]),
        ('regional_occupancy', [0.92, 0.9, 0.95]), ('cold_day', [5, 0, 10])
    ) rules(rule, tried)
),
counts AS (
    SELECT s.rule, setting, is_default, count(t.rule) AS tested,
           count(*) FILTER (CASE s.rule
               WHEN 'peer_deviation' THEN value > base + setting OR value < base - setting
               WHEN 'search_spike' THEN value * 10 > base * round(setting * 10)
               WHEN 'cold_day' THEN value < setting
               ELSE value > setting
           END) AS flagged
    FROM settings s
    LEFT JOIN tested t ON s.rule = t.rule
    GROUP BY ALL
)
SELECT *, flagged / nullif(tested, 0) AS flagged_share,
       flagged - max(flagged) FILTER (is_default) OVER (PARTITION BY rule) AS change_from_default
FROM counts
