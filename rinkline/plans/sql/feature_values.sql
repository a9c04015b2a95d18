-- One row per shot and feature.
-- uses: encoded_shots
SELECT * FROM encoded_shots
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (game_id, feed_id, event_idx, split, label))))
