-- uses: model_scores, model_matrix
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, model_version, split ORDER BY preds_prob)
        + (count(*) OVER (PARTITION BY model_name, model_version, split, preds_prob) - 1) / 2 AS mid_rank
    FROM model_scores JOIN model_matrix m ON id.game_id = m.game_id AND id.event_idx = m.event_idx
)
SELECT model_name, model_version, split, count(*) AS shots, sum(label)::BIGINT AS goals, sum(preds_prob) AS xg,
    avg(((preds_prob > 0.5) = (label = 1))::INTEGER) AS accuracy,
    (sum(mid_rank * label) - goals * (goals + 1) / 2) / nullif(goals * (shots - goals), 0) AS auc
FROM ranked
GROUP BY model_name, model_version, split
