-- uses: measured_shots, usual_types
SELECT game_id, feed_id, event_idx,
    CASE
        WHEN game_type = 'R' AND season IN ('2015-2016', '2016-2017', '2017-2018', '2018-2019', '2019-2020') THEN 'train'
        WHEN game_type = 'R' AND season = '2020-2021' THEN 'test_regular'
        WHEN game_type = 'P' AND season = '2020-2021' THEN 'test_playoff'
        ELSE 'unused'
    END AS split,
    (event_type = 'GOAL')::INTEGER AS label,
    coalesce(COLUMNS(* EXCLUDE (game_id, feed_id, event_idx, game_type, season, event_type))::DOUBLE, 0) AS '\0'
FROM (
    SELECT game_id, feed_id, event_idx, game_type, season, event_type,
        game_seconds, period, coord_x, coord_y, shot_distance, abs(shot_angle) AS shot_angle,
        list_position(
            ['Backhand', 'Deflected', 'Slap Shot', 'Snap Shot', 'Tip-In', 'Wrap-around', 'Wrist Shot', 'Batted', 'Poke'],
            coalesce(shot_type, usual_type)) AS shot_type,
        list_position(
            ['SHOT', 'GOAL', 'BLOCKED_SHOT', 'CHALLENGE', 'FACEOFF', 'GIVEAWAY', 'HIT', 'MISSED_SHOT', 'PENALTY',
             'PERIOD_END', 'PERIOD_READY', 'PERIOD_START', 'STOP', 'TAKEAWAY', 'PERIOD_OFFICIAL', 'SHOOTOUT_COMPLETE',
             'GAME_OFFICIAL', 'GAME_END'],
            prev_event_type) - 1 AS prev_event_type,
        prev_coord_x, prev_coord_y, time_from_prev_event, distance_from_prev_event, rebound, change_in_angle, speed,
        empty_net, is_home, is_forward, is_shorthanded
    FROM measured_shots JOIN usual_types USING (game_id, feed_id)
)
