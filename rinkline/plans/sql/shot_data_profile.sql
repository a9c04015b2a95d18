-- uses: shot_table, clean_shots, shot_features
WITH cleaned AS (
    SELECT t.* EXCLUDE (shot_type, empty_net, strength), c.shot_type, c.empty_net, c.strength
    FROM shot_table t JOIN clean_shots c USING (game_id, event_idx)
),
counts AS (
    SELECT 'raw' AS stage, season AS part, count(*) AS shots, count(COLUMNS(*)) FROM shot_table GROUP BY 2
    UNION ALL BY NAME
    SELECT 'clean' AS stage, season AS part, count(*) AS shots, count(COLUMNS(*)) FROM cleaned GROUP BY 2
    UNION ALL BY NAME
    SELECT 'features' AS stage, season AS part, count(*) AS shots, count(COLUMNS(*)) FROM shot_features GROUP BY 2
)
SELECT coalesce(part, 'unknown') AS season, stage, column_name, shots, filled, 1 - filled / shots AS missing_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (stage, part, shots)) INTO NAME column_name VALUE filled)
