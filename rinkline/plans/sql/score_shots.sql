-- uses: scored_shots
SELECT game_id, event_idx, team, preds_prob, prediction, label FROM scored_shots
