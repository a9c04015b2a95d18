-- feeds: polled_feeds
-- usual_types: feed_shot_types
-- uses: first_seen_shots, scored_shots
SELECT game_id, shot_no, feed_id AS poll_id, event_idx, team, preds_prob, prediction, s.label
FROM first_seen_shots JOIN scored_shots s USING (game_id, feed_id, event_idx)
