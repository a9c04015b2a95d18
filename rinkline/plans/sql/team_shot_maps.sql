-- The two-dimensional convolution written out in full.
-- uses: team_excess_shot_rates
WITH taps AS (
    SELECT year, team, ix, iy, tap // 9 - 4 AS a, tap % 9 - 4 AS b, exp(-(a * a + b * b) / 2) AS weight,
        CASE WHEN ix + a < 0 THEN -ix - a - 1 WHEN ix + a > 25 THEN 51 - ix - a ELSE ix + a END AS from_x,
        CASE WHEN iy + b < 0 THEN -iy - b - 1 WHEN iy + b > 17 THEN 35 - iy - b ELSE iy + b END AS from_y
    FROM (SELECT *, unnest(range(81)) AS tap FROM team_excess_shot_rates)
),
blurred AS (
    SELECT t.year, t.team, t.ix, t.iy, sum(weight * excess) / sum(weight) AS smoothed
    FROM taps t
    JOIN team_excess_shot_rates e ON e.year = t.year AND e.team = t.team AND e.ix = from_x AND e.iy = from_y
    GROUP BY ALL
)
SELECT year, team, ix, iy, if(ix = 25, 89, 4 * ix)::DOUBLE AS x_center, (5 * iy - 42.5)::DOUBLE AS y_center, smoothed,
    smoothed / nullif(max(abs(smoothed)) OVER (PARTITION BY year, team), 0) AS normalized
FROM blurred
