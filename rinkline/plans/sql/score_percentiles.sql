-- uses: predictions
SELECT model_name, unnest(range(0, 101, 5))::INTEGER AS pct,
    unnest(quantile_cont(score, list_transform(range(21), lambda step: step / 20))) AS score
FROM predictions
GROUP BY model_name
