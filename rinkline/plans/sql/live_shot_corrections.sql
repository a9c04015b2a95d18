-- feeds: newest_live_polls
-- usual_types: feed_shot_types
-- uses: scored_shots
SELECT game_id, event_idx, feed_id AS poll_id, team, shot_distance, preds_prob, prediction, label FROM scored_shots
