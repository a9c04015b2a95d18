-- uses: newest_polls
SELECT game_id, feed_id AS poll_id, try_cast(left(game_data.game.season, 4) AS INTEGER) AS year,
    game_data.game.type AS game_type, game_data.status.abstractGameState AS state,
    coalesce(len(live_data.plays.allPlays), 0)::INTEGER AS plays
FROM newest_polls
