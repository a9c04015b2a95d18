-- Shots with the default model's probability.
-- uses: model_scores, measured_shots
SELECT s.*, preds_prob, (preds_prob > 0.5)::INTEGER AS prediction, (event_type = 'GOAL')::INTEGER AS label
FROM measured_shots s
JOIN model_scores ON id.game_id = s.game_id AND id.feed_id = s.feed_id AND id.event_idx = s.event_idx
WHERE model_name = 'boosted-extra' AND model_version = '1.0.0'
