-- The type that fills each feed's gaps: the commonest of all shots.
-- uses: shots
SELECT DISTINCT game_id, feed_id,
    (SELECT shot_type FROM shots WHERE shot_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS usual_type
FROM shots
