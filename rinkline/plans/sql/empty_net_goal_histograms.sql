-- uses: measure_bins, shot_measures
SELECT b.measure, bin_lo, count(*) FILTER (empty_net) AS empty_net_goals, count(*) FILTER (NOT empty_net) AS guarded_goals
FROM measure_bins b
LEFT JOIN shot_measures s ON s.measure = b.measure AND event_type = 'GOAL' AND value BETWEEN bin_lo AND bin_lo + 10
    AND (value < bin_lo + 10 OR value = top)
GROUP BY ALL
