-- uses: measure_bins, shot_measures
SELECT b.measure, bin_lo, count(*) FILTER (event_type = 'SHOT') AS no_goals, count(*) FILTER (event_type = 'GOAL') AS goals
FROM measure_bins b
LEFT JOIN shot_measures s ON s.measure = b.measure AND value BETWEEN bin_lo AND bin_lo + 10
    AND (value < bin_lo + 10 OR value = top)
GROUP BY ALL
