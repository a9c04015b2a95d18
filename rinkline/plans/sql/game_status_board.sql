-- uses: newest_polls
SELECT game_id, feed_id AS poll_id, game_data.teams.home.name AS home_team, game_data.teams.away.name AS away_team,
    CASE game_data.status.abstractGameState WHEN 'Final' THEN 'FINAL' WHEN 'Preview' THEN 'Preview' ELSE 'live' END
        AS status,
    CASE WHEN status = 'Preview' THEN
        strftime(try_strptime(game_data.datetime.dateTime, '%Y-%m-%dT%H:%M:%SZ') - INTERVAL 5 HOUR, '%-I:%M %p')
    END AS start_label,
    CASE WHEN status = 'live' THEN live_data.plays.allPlays[-1].about.ordinalNum END AS period_label,
    CASE WHEN status = 'live' THEN live_data.plays.allPlays[-1].about.periodTimeRemaining END AS time_remaining
FROM newest_polls
