-- uses: tidy_shot_export
SELECT b.year, bin_lo::INTEGER AS bin_lo, count(game_id) AS attempts, count(*) FILTER (event_type = 'Goal') AS goals,
    goals / nullif(attempts, 0) AS goal_share
FROM (SELECT year, unnest(range(1, 101, 10)) AS bin_lo FROM tidy_shot_export WHERE year IS NOT NULL GROUP BY year) b
LEFT JOIN (SELECT *, sqrt((89 - abs(coord_x)) ** 2 + coord_y ** 2) AS distance FROM tidy_shot_export) s
    ON s.year = b.year AND distance > bin_lo AND distance <= bin_lo + 10
GROUP BY b.year, bin_lo
