-- uses: predictions, sorted_scores
WITH cuts AS (
    SELECT s.model_name, bin, score AS low, lead(score) OVER (PARTITION BY s.model_name ORDER BY bin) AS high
    FROM (SELECT model_name, count(*) AS n, unnest(range(21)) AS bin FROM predictions GROUP BY model_name) b
    JOIN sorted_scores s ON s.model_name = b.model_name AND place = (n - 1) * bin // 20
),
counted AS (
    SELECT c.model_name, bin, count(*) FILTER (label = 1) AS goals, count(*) FILTER (label = 0) AS no_goals
    FROM cuts c LEFT JOIN predictions p ON p.model_name = c.model_name AND score > low AND score <= high
    WHERE bin < 20
    GROUP BY ALL
)
SELECT model_name, bin::INTEGER AS bin, (2.5 + 5 * bin)::DOUBLE AS bin_center, goals, no_goals,
    round_even(1000 * goals / nullif(goals + no_goals, 0), 0) / 1000 AS goal_rate,
    100 * sum(goals) OVER (PARTITION BY model_name ORDER BY bin DESC)
        / nullif(sum(goals) OVER (PARTITION BY model_name), 0) AS cum_goal_pct
FROM counted
