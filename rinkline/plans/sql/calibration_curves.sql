-- uses: predictions
SELECT model_name, n_bins, len(list_filter(range(1, n_bins), lambda edge: score > edge / n_bins))::INTEGER AS bin,
    count(*) AS shots, avg(score) AS mean_score, avg(label) AS goal_share
FROM (SELECT *, unnest([5, 10]) AS n_bins FROM predictions)
GROUP BY ALL
