-- feeds: merged_feeds
-- uses: shot_type_success, goal_share_by_distance, goal_share_by_distance_and_type, team_shot_maps
SELECT year, 'shot_type_success' AS chart, shot_type AS series, 0 AS x, 0 AS y, total AS attempts, success_rate AS value
FROM shot_type_success
UNION ALL
SELECT year, 'goal_share_by_distance', '', bin_lo, 0, attempts, goal_share FROM goal_share_by_distance
UNION ALL
SELECT year, 'goal_share_by_distance_and_type', shot_type, bin_lo, 0, attempts, goal_share
FROM goal_share_by_distance_and_type
UNION ALL
SELECT year, 'team_shot_maps', team, ix, iy, shots, normalized
FROM team_shot_maps JOIN team_excess_shot_rates USING (year, team, ix, iy)
