-- uses: folded_shots
SELECT year, ix, iy, count(*) AS shots, avg((event_type = 'Goal')::INTEGER) AS goal_share,
    count(DISTINCT shooter) AS shooters, median(sqrt(x * x + y * y)) AS median_distance
FROM folded_shots
WHERE iy IS NOT NULL
GROUP BY ALL
