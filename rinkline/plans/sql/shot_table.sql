-- uses: shots
SELECT game_id, event_idx, season, game_type, date_time, period, period_time, event_type, team, team_code, rink_side,
    coord_x, coord_y, shooter, goalie, shot_type, empty_net, strength, prev_event_type, prev_coord_x, prev_coord_y,
    prev_period, prev_period_time, is_home, is_forward, is_shorthanded
FROM shots
