-- uses: predictions, current_feeds
WITH dated AS (
    SELECT model_name, score, label,
        coalesce(left(game_data.game.season, 4) || '-' || game_data.game.season[5:], 'unknown') AS season,
        coalesce(game_data.game.type, 'unknown') AS game_type
    FROM predictions LEFT JOIN current_feeds ON game_id = game_pk
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, season, game_type ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, season, game_type, score) - 1) / 2 AS mid_rank
    FROM dated
)
SELECT model_name, season, game_type, count(*) AS shots, sum(label)::BIGINT AS goals,
    (sum(mid_rank * label) - goals * (goals + 1) / 2) / nullif(goals * (shots - goals), 0) AS auc,
    avg(((score > 0.5) = (label = 1))::INTEGER) AS accuracy
FROM ranked
GROUP BY model_name, season, game_type
