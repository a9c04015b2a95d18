-- uses: tidy_shot_export
SELECT *, 89 - abs(coord_x) AS x, if(coord_x < 0, -coord_y, coord_y) AS y,
    floor((x + 2) / 4)::INTEGER AS ix,
    CASE WHEN y = 45 THEN 17 WHEN y >= -45 AND y < 45 THEN floor((y + 45) / 5)::INTEGER END AS iy
FROM tidy_shot_export
WHERE year IS NOT NULL AND abs(coord_x) <= 89
