-- uses: measure_bins, shot_measures
SELECT b.measure, bin_lo + 5 AS bin_mid, count(*) AS attempts, count(*) FILTER (event_type = 'GOAL') AS goals,
    round_even(1000 * goals / attempts, 0) / 1000 AS goal_rate
FROM measure_bins b JOIN shot_measures s ON s.measure = b.measure AND value > bin_lo AND value <= bin_lo + 10
GROUP BY b.measure, bin_lo
