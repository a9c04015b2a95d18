-- The exact counts that the kept-up sketches estimate.
-- feeds: all_feeds
-- uses: tidy_shot_export
SELECT year, team, count(DISTINCT game_id) AS team_games, count(DISTINCT shooter) AS team_shooters, league_games,
    league_shooters
FROM tidy_shot_export
JOIN (
    SELECT year, count(DISTINCT game_id) AS league_games, count(DISTINCT shooter) AS league_shooters
    FROM tidy_shot_export GROUP BY year
) USING (year)
WHERE team IS NOT NULL
GROUP BY ALL
