-- uses: tidy_shot_export
SELECT year, team, count(*) AS shots, count(DISTINCT game_id) AS team_games, league_games
FROM tidy_shot_export
JOIN (SELECT year, count(DISTINCT game_id) AS league_games FROM tidy_shot_export GROUP BY year) USING (year)
WHERE team IS NOT NULL
GROUP BY ALL
