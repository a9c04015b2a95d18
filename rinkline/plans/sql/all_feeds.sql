-- Every stored fetch, superseded ones included.
SELECT game_pk AS game_id, feed_id, fetched_at, game_data, live_data FROM game_feeds
