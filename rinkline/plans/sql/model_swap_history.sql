-- uses: ordered_swaps
SELECT swap_id,
    CASE
        WHEN requested IS NULL THEN 'failed'
        WHEN requested = lag(active, 1, ['boosted-extra', '1.0.0']) OVER (ORDER BY place) THEN 'unchanged'
        WHEN requested = ['boosted-extra', '1.0.0'] OR place > min(place) OVER (PARTITION BY active) THEN 'cached'
        ELSE 'loaded'
    END AS outcome,
    active[1] AS active_name, active[2] AS active_version
FROM ordered_swaps
