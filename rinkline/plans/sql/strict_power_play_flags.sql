-- uses: flagged_attempts
SELECT game_id, event_idx, team_id, is_shorthanded, strict_flag FROM flagged_attempts
