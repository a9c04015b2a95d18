-- Each game's newest good poll that holds live data.
-- uses: polled_feeds
SELECT * FROM polled_feeds
WHERE live_data IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, feed_id DESC) = 1
