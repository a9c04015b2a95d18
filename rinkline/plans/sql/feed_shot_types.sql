-- The type that fills each feed's gaps: the commonest of its own shots.
-- uses: shots
SELECT game_id, feed_id, first(shot_type ORDER BY uses DESC, shot_type) AS usual_type
FROM (SELECT game_id, feed_id, shot_type, count(shot_type) AS uses FROM shots GROUP BY ALL)
GROUP BY ALL
