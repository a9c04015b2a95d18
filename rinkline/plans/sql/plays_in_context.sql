-- uses: plays
SELECT *, lag(event_idx) OVER feed AS prev_event_idx, lag(event_type) OVER feed AS prev_event_type,
    lag(if(coord_y IS NULL, NULL, coord_x)) OVER feed AS prev_coord_x,
    lag(if(coord_x IS NULL, NULL, coord_y)) OVER feed AS prev_coord_y,
    lag(period) OVER feed AS prev_period, lag(period_time) OVER feed AS prev_period_time,
    lag(60 * mm + ss) OVER feed AS prev_seconds
FROM plays
WHERE NOT shootout
WINDOW feed AS (PARTITION BY game_id, feed_id ORDER BY event_idx)
