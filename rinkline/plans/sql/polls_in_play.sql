-- Each game's good polls up to and including its first final one.
-- uses: polled_feeds
SELECT *, game_data.status.abstractGameState IS NOT DISTINCT FROM 'Final' AS is_final
FROM polled_feeds
QUALIFY count(*) FILTER (is_final) OVER (
    PARTITION BY game_id ORDER BY fetched_at, feed_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
