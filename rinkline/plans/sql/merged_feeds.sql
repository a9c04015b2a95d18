-- The archive after applying the newest polls.
-- uses: current_feeds, newest_polls
SELECT p.*, if(f.game_id IS NULL, 'inserted', 'updated') AS action
FROM newest_polls p LEFT JOIN current_feeds f ON f.game_id = p.game_id
WHERE f.game_id IS NULL OR p.fetched_at > f.fetched_at
UNION ALL
SELECT f.*, 'kept'
FROM current_feeds f ANTI JOIN newest_polls p ON f.game_id = p.game_id AND p.fetched_at > f.fetched_at
