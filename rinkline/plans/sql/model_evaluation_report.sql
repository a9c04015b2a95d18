-- The AUC comes from the rank sum of the goals.
-- uses: predictions, live_model_monitor
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
    FROM predictions
)
SELECT model_name, shots, goals,
    (sum(mid_rank * label) - goals * (goals + 1) / 2) / nullif(goals * (shots - goals), 0) AS auc, accuracy, f1
FROM ranked JOIN live_model_monitor USING (model_name)
GROUP BY model_name, shots, goals, accuracy, f1
