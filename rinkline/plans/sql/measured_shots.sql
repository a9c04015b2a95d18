-- Shots with their geometry, clocks and movement, before gaps are filled.
-- uses: shots
WITH aimed AS (
    SELECT *, if(sum(coord_x) OVER (PARTITION BY game_id, feed_id, period, team_code) > 0, 89, -89) AS goal_x,
        60 * mm + ss AS period_seconds, 60 * mm + ss - prev_seconds AS time_from_prev_event,
        round(100 * sqrt((coord_x - prev_coord_x) ** 2 + (coord_y - prev_coord_y) ** 2)) AS hundredths_moved
    FROM shots
)
SELECT *, if(goal_x > 0, 'right', 'left') AS goal_side,
    round_even(sqrt((goal_x - coord_x) ** 2 + coord_y ** 2), 2) AS shot_distance,
    if(coord_x = goal_x, 90 * sign(nullif(coord_y, 0)), round_even(degrees(atan(coord_y / (goal_x - coord_x))), 2))
        AS shot_angle,
    if(prev_coord_x = goal_x, 90 * sign(nullif(prev_coord_y, 0)),
        round_even(degrees(atan(prev_coord_y / (goal_x - prev_coord_x))), 2)) AS prev_angle,
    CASE WHEN period IS NOT NULL THEN
        1200 * least(3, period - 1) + if(game_type = 'R', 300, 1200) * greatest(0, period - 4) + period_seconds
    END AS game_seconds,
    hundredths_moved / 100 AS distance_from_prev_event,
    prev_event_type IS NOT DISTINCT FROM 'SHOT' AS rebound,
    if(rebound, abs(shot_angle - prev_angle), 0) AS change_in_angle,
    round_even(hundredths_moved / nullif(time_from_prev_event, 0), 0) / 100 AS speed
FROM aimed
