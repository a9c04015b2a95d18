-- uses: polled_feeds
SELECT * FROM polled_feeds
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, feed_id DESC) = 1
