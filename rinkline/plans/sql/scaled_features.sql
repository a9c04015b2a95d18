-- uses: feature_values
WITH spreads AS (
    SELECT feature, avg(value) AS mean, stddev_pop(value) AS deviation, avg(label) AS goal_share
    FROM feature_values WHERE split = 'train' GROUP BY feature
),
categories AS (
    SELECT feature, value, count(*) AS n, sum(label) AS s FROM feature_values WHERE split = 'train' GROUP BY ALL
),
scaled AS (
    SELECT game_id, event_idx, split, label, feature,
        CASE
            WHEN feature IN ('rebound', 'empty_net', 'is_home', 'is_forward', 'is_shorthanded') THEN value
            WHEN feature NOT IN ('period', 'shot_type', 'prev_event_type')
                THEN (value - mean) / if(deviation = 0, 1, deviation)
            WHEN coalesce(n, 0) < 2 THEN goal_share
            WHEN split = 'train' THEN (s - label) / (n - 1)
            ELSE s / n
        END AS result
    FROM feature_values JOIN spreads USING (feature) LEFT JOIN categories USING (feature, value)
)
SELECT * FROM scaled
PIVOT (max(result) FOR feature IN (
    'game_seconds', 'period', 'coord_x', 'coord_y', 'shot_distance', 'shot_angle', 'shot_type', 'prev_event_type',
    'prev_coord_x', 'prev_coord_y', 'time_from_prev_event', 'distance_from_prev_event', 'rebound', 'change_in_angle',
    'speed', 'empty_net', 'is_home', 'is_forward', 'is_shorthanded'))
