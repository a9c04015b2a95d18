-- uses: predictions
SELECT DISTINCT model_name, score AS threshold,
    (sum(label) OVER above)::BIGINT AS true_positives, (sum(1 - label) OVER above)::BIGINT AS false_positives,
    sum(label) OVER above / nullif(sum(label) OVER model, 0) AS tpr,
    sum(1 - label) OVER above / nullif(sum(1 - label) OVER model, 0) AS fpr
FROM predictions
WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY score DESC)
