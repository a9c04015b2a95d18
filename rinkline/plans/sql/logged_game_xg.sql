SELECT model_name, game_pk AS game_id, team, count(*) AS shots, sum(label)::BIGINT AS goals, sum(preds_prob) AS xg,
    last(period ORDER BY shot_no) AS last_period
FROM (
    SELECT * FROM prediction_log
    WHERE preds_prob IS NOT NULL AND label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, game_pk, shot_no ORDER BY logged_at DESC, prediction_id DESC) = 1
)
WHERE team IS NOT NULL
GROUP BY ALL
