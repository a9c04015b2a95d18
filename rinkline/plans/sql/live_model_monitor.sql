-- uses: predictions
SELECT model_name, count(*) AS shots, sum(label)::BIGINT AS goals, sum(score) AS xg,
    avg(((score > 0.5) = (label = 1))::INTEGER) AS accuracy,
    coalesce(2 * count(*) FILTER (score > 0.5 AND label = 1) / nullif(count(*) FILTER (score > 0.5) + goals, 0), 0) AS f1
FROM predictions
GROUP BY model_name
