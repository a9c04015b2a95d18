-- Each game's latest feed.
SELECT game_pk AS game_id, feed_id, fetched_at, game_data, live_data
FROM game_feeds
QUALIFY row_number() OVER (PARTITION BY game_pk ORDER BY fetched_at DESC, feed_id DESC) = 1
