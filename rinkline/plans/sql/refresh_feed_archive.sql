-- uses: merged_feeds
SELECT game_id, action, feed_id AS source_id, game_data.status.abstractGameState AS state,
    coalesce(len(live_data.plays.allPlays), 0)::INTEGER AS plays
FROM merged_feeds
