-- feeds: merged_feeds
-- uses: shot_features
SELECT * FROM shot_features
