-- feeds: polled_feeds
-- usual_types: feed_shot_types
-- uses: first_seen_shots, model_scores, ordered_swaps
SELECT game_id, shot_no, feed_id AS poll_id, model[1] AS model_name, model[2] AS model_version, preds_prob, label
FROM (
    SELECT *, coalesce((SELECT arg_max(active, place) FROM ordered_swaps WHERE requested_at <= fetched_at),
        ['boosted-extra', '1.0.0']) AS model
    FROM first_seen_shots
) f
LEFT JOIN model_scores s ON id.game_id = f.game_id AND id.feed_id = f.feed_id AND id.event_idx = f.event_idx
    AND model = [s.model_name, s.model_version]
