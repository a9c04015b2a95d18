-- uses: tidy_shot_export, goal_share_by_distance
SELECT b.year, bin_lo, b.shot_type, count(game_id) AS attempts, count(*) FILTER (event_type = 'Goal') AS goals,
    if(attempts >= 30, goals / attempts, NULL) AS goal_share
FROM (
    SELECT year, bin_lo,
        unnest(['Backhand', 'Deflected', 'Slap Shot', 'Snap Shot', 'Tip-In', 'Wrap-around', 'Wrist Shot']) AS shot_type
    FROM goal_share_by_distance
) b
LEFT JOIN (SELECT *, sqrt((89 - abs(coord_x)) ** 2 + coord_y ** 2) AS distance FROM tidy_shot_export) s
    ON s.year = b.year AND s.shot_type = b.shot_type AND distance > bin_lo AND distance <= bin_lo + 10
GROUP BY b.year, bin_lo, b.shot_type
