-- Each numbered shot of a game in the earliest poll that holds it, up to the first final one.
-- uses: shots
WITH in_play AS (
    SELECT game_id, feed_id, fetched_at FROM feeds
    QUALIFY count(*) FILTER (game_data.status.abstractGameState = 'Final') OVER (
        PARTITION BY game_id ORDER BY fetched_at, feed_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
),
counted AS (
    SELECT game_id, feed_id, fetched_at, event_idx, (event_type = 'GOAL')::INTEGER AS label,
        (row_number() OVER (PARTITION BY game_id, feed_id ORDER BY event_idx))::INTEGER AS shot_no
    FROM shots JOIN in_play USING (game_id, feed_id)
)
SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY game_id, shot_no ORDER BY fetched_at, feed_id) = 1
