-- uses: shot_features
WITH binned AS (
    SELECT event_type, least(10 * floor(shot_distance / 10), 190)::INTEGER AS d,
        least(10 * floor(shot_angle / 10), 80)::INTEGER AS a
    FROM shot_features
    WHERE shot_distance <= 200 AND shot_angle IS NOT NULL
)
SELECT event_type, d AS distance_lo, d + 10 AS distance_hi, a AS angle_lo, a + 10 AS angle_hi, count(*) AS shots
FROM binned GROUP BY event_type, d, a
UNION ALL
SELECT event_type, d, d + 10, -90, 90, count(*) FROM binned GROUP BY event_type, d
UNION ALL
SELECT event_type, 0, 200, a, a + 10, count(*) FROM binned GROUP BY event_type, a
