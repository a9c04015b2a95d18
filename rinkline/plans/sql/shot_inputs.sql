-- Shots as cases for the registered models.
-- uses: feature_values
SELECT {'game_id': game_id, 'feed_id': feed_id, 'event_idx': event_idx} AS id, feature, value FROM feature_values
