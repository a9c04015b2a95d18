-- uses: measured_shots, clean_shots
SELECT game_id, event_idx, date_time, season, game_type, game_seconds, period, period_time, period_seconds, event_type,
    coord_x, coord_y, prev_period_time, prev_event_type, prev_coord_x, prev_coord_y, team, team_code, goal_side,
    shooter, goalie, shot_distance, shot_angle, distance_from_prev_event, time_from_prev_event, rebound,
    change_in_angle, speed, c.shot_type, c.empty_net, c.strength, is_home, is_forward, is_shorthanded
FROM measured_shots JOIN clean_shots c USING (game_id, event_idx)
