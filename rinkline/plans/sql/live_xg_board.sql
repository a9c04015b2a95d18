-- feeds: newest_live_polls
-- usual_types: feed_shot_types
-- uses: feed_boards
SELECT * EXCLUDE (shots) FROM feed_boards
WHERE EXISTS (
    SELECT 1 FROM model_registry WHERE model_name = 'boosted-extra' AND model_version = '1.0.0' AND intercept IS NOT NULL
)
