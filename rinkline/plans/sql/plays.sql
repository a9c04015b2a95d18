-- Every play of the feeds under study, flat.
-- uses: feeds
SELECT game_id, feed_id, (position - 1)::INTEGER AS event_idx,
    left(game_data.game.season, 4) || '-' || game_data.game.season[5:] AS season,
    game_data.game.type AS game_type, game_data.datetime.dateTime AS game_time,
    game_data.teams.home AS home, game_data.teams.away AS away, opening,
    play.result.event AS event_name, play.result.eventTypeId AS event_type, play.result.description AS description,
    play.result.secondaryType AS shot_type, play.result.emptyNet AS empty_net,
    play.result.penaltyMinutes AS minutes, play.result.strength.name AS strength,
    play.about.period AS period, play.about.periodTime AS period_time, play.about.dateTime AS date_time,
    play.about.periodType IS NOT DISTINCT FROM 'SHOOTOUT' AS shootout,
    try_cast(trim(split_part(play.about.periodTime, ':', 1)) AS INTEGER) AS mm,
    try_cast(trim(split_part(play.about.periodTime, ':', 2)) AS INTEGER) AS ss,
    play.coordinates.x AS coord_x, play.coordinates.y AS coord_y, play.team AS club, play.players AS players,
    game_data.players['ID' || play.players[1].player.id].primaryPosition.type AS first_position
FROM (
    SELECT game_id, feed_id, game_data, live_data.linescore.periods[1] AS opening,
        unnest(live_data.plays.allPlays) AS play, generate_subscripts(live_data.plays.allPlays, 1) AS position
    FROM feeds
)
