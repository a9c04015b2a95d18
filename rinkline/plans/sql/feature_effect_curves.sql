-- uses: shapley_values
WITH placed AS (
    SELECT *, (value - min(value) OVER own) / nullif(max(value) OVER own - min(value) OVER own, 0) AS place
    FROM shapley_values
    WINDOW own AS (PARTITION BY feature)
)
SELECT model_name, feature, least(floor(coalesce(place, 0) * 20), 19)::INTEGER AS bin, count(*) AS shots,
    min(value) AS lowest_value, max(value) AS highest_value, avg(contribution) AS effect, stddev_pop(contribution) AS spread
FROM placed
GROUP BY ALL
