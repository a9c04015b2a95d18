-- uses: predictions
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY score DESC, prediction_id) - 1 AS place FROM predictions
),
bins AS (
    SELECT model_name, count(*) AS n, sum(label) AS all_goals, unnest(range(20)) AS bin FROM predictions GROUP BY model_name
),
counted AS (
    SELECT b.model_name, bin, all_goals, count(label) AS shots, count(*) FILTER (label = 1) AS goals
    FROM bins b LEFT JOIN ranked r
        ON r.model_name = b.model_name AND place >= floor(bin * (n / 20)) AND place < floor((bin + 1) * (n / 20))
    GROUP BY ALL
)
SELECT model_name, bin::INTEGER AS bin, (97.5 - 5 * bin)::DOUBLE AS bin_center, shots, goals,
    goals / nullif(shots, 0) AS goal_rate,
    sum(goals) OVER (PARTITION BY model_name ORDER BY bin) / nullif(all_goals, 0) AS cum_goal_share
FROM counted
