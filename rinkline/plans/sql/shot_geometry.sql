-- uses: measured_shots
SELECT game_id, event_idx, goal_side, shot_distance, shot_angle, prev_angle FROM measured_shots
