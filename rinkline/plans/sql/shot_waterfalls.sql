-- uses: shapley_values
WITH ordered AS (
    SELECT *, least(10, row_number() OVER (
        PARTITION BY game_id, event_idx ORDER BY round(abs(contribution), 9) DESC, feature
    ))::INTEGER AS bar
    FROM shapley_values
),
bars AS (
    SELECT model_name, game_id, event_idx, bar, base_value,
        CASE WHEN count(*) = 1 THEN min(feature) END AS feature, CASE WHEN count(*) = 1 THEN min(value) END AS value,
        count(*)::INTEGER AS features, sum(contribution) AS contribution
    FROM ordered
    GROUP BY ALL
)
SELECT * EXCLUDE (base_value), base_value + sum(contribution) OVER upwards - contribution AS start,
    base_value + sum(contribution) OVER upwards AS finish
FROM bars
WINDOW upwards AS (PARTITION BY game_id, event_idx ORDER BY bar DESC)
