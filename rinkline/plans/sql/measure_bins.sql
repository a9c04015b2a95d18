-- The distance and angle bins, with the upper end of each measure.
SELECT 'distance' AS measure, range::INTEGER AS bin_lo, 200 AS top FROM range(0, 200, 10)
UNION ALL
SELECT 'angle', range::INTEGER, 90 FROM range(-90, 90, 10)
