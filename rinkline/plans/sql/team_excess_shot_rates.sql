-- uses: folded_shots, league_shot_rate_grid
SELECT year, team, ix, iy, count(game_id) AS shots, team_games, count(game_id) / team_games AS team_rate,
    rate AS league_rate, count(game_id) / team_games - rate AS excess
FROM (SELECT year, team, count(DISTINCT game_id) AS team_games FROM folded_shots WHERE team IS NOT NULL GROUP BY ALL)
JOIN league_shot_rate_grid USING (year)
LEFT JOIN folded_shots USING (year, team, ix, iy)
GROUP BY year, team, ix, iy, team_games, rate
