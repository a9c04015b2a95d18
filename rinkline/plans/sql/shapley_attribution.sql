-- uses: shapley_values
SELECT game_id, event_idx, feature, contribution, base_value FROM shapley_values
