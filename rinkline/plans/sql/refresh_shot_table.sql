-- feeds: merged_feeds
-- uses: shots
SELECT game_id, event_idx, action <> 'kept' AS refreshed, season, event_type, team, coord_x, coord_y, shooter,
    shot_type, prev_event_type, is_shorthanded
FROM shots JOIN feeds USING (game_id)
