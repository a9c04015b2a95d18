-- uses: folded_shots
WITH cells AS (
    SELECT year, games, (cell // 18)::INTEGER AS ix, (cell % 18)::INTEGER AS iy
    FROM (SELECT year, count(DISTINCT game_id) AS games, unnest(range(468)) AS cell FROM folded_shots GROUP BY year)
)
SELECT year, ix, iy, count(game_id) AS shots, games, count(game_id) / 2 / games AS rate
FROM cells LEFT JOIN folded_shots USING (year, ix, iy)
GROUP BY year, ix, iy, games
