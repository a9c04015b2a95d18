-- uses: flagged_attempts
SELECT game_id, event_idx, team_id, is_shorthanded FROM flagged_attempts
