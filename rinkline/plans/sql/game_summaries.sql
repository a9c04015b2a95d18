-- uses: current_feeds
SELECT game_id, left(game.season, 4) || '-' || game.season[5:] AS season,
    CASE game.type WHEN 'R' THEN 'Regular' WHEN 'P' THEN 'Playoff' END AS game_type,
    row_number() OVER (PARTITION BY game.season, game.type IS NOT DISTINCT FROM 'R' ORDER BY game_id) AS game_no,
    game_data.datetime.dateTime AS start_time,
    score.home.team.triCode AS home_code, score.away.team.triCode AS away_code,
    score.home.goals AS home_goals, score.away.goals AS away_goals,
    score.home.shotsOnGoal AS home_shots, score.away.shotsOnGoal AS away_shots,
    coalesce(len(live_data.plays.allPlays), 0)::INTEGER AS plays
FROM (SELECT *, game_data.game AS game, live_data.linescore.teams AS score FROM current_feeds)
