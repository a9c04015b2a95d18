-- The scoreboard of every feed, with or without shots.
-- uses: scored_shots
WITH sums AS (
    SELECT game_id, count(*) AS shots, last(period ORDER BY event_idx) AS period,
        last(period_seconds ORDER BY event_idx) AS period_seconds,
        sum(preds_prob) FILTER (team = home.name) AS home_sum, sum(preds_prob) FILTER (team = away.name) AS away_sum,
        sum(label) FILTER (team = home.name) AS home_scored, sum(label) FILTER (team = away.name) AS away_scored
    FROM scored_shots GROUP BY game_id
)
SELECT game_id, feed_id AS poll_id, shots,
    CASE game_data.status.abstractGameState WHEN 'Final' THEN 'FINAL' WHEN 'Preview' THEN 'Preview' ELSE 'live' END
        AS status,
    game_data.teams.home.name AS home_team, game_data.teams.away.name AS away_team, period,
    CASE WHEN status = 'live' THEN 1200 - period_seconds WHEN shots > 0 THEN 0 END AS seconds_left,
    round_even(coalesce(home_sum, 0), 1) AS home_xg, round_even(coalesce(away_sum, 0), 1) AS away_xg,
    coalesce(home_scored, 0)::BIGINT AS home_goals, coalesce(away_scored, 0)::BIGINT AS away_goals,
    home_goals - home_xg AS home_diff, away_goals - away_xg AS away_diff
FROM feeds LEFT JOIN sums USING (game_id)
