-- uses: plays_in_context
SELECT game_id, event_idx, event_type, prev_event_idx, prev_event_type, prev_coord_x, prev_coord_y,
    prev_period, prev_period_time
FROM plays_in_context
